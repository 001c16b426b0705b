"""Detection and masking of personal data (PII), including obfuscated forms."""

"""Score texts for toxicity after reversing obfuscation used to evade word filters."""

"""Edge-case and boundary-value rows. All are synthetic, including the corrupt records."""

import math
from decimal import Decimal

from tests.support import timestamp_at, make_post

TEXTS = [
    None,
    "",
    " ",
    "   ",
    "a  b",
    " a",
    "a b  ",
    "a\tb\n#c",
    "é😀",
    "# ##x a#b",
    "#A #a #a #a! #a…?",
    "#İz #ΟΔΟΣ #οδος",
    "#😀 #ｚ #z",
    "no break #here \x00",
    "good good bad Good  good.",
    " ".join(f"#many{n}" for n in range(150)),
    "long " * 5_000 + "#tail",
]

POSTS = [
    *(make_post(post_id, text, 30.0) for post_id, text in enumerate(TEXTS)),
    # Duplicate deliveries: exact copies, later redeliveries, and ties on all but one field.
    *[make_post(100, "#again", 10)] * 3,
    make_post(100, "#aga", 9_000, delay=8_990),
    make_post(101, "b", 11, user=2),
    make_post(101, "a", 11, user=None),
    make_post(101, "c", 11, delay=None, user=1),
    make_post(102, None, 12),
    make_post(102, "text at last", 13),
    # Exactly at the late and early arrival thresholds, and one microsecond beyond each.
    make_post(110, "#edge", 600, delay=120),
    make_post(111, "#edge", 600, delay=120.000001),
    make_post(112, "#edge", 600, delay=-120),
    make_post(113, "#edge", 600, delay=-120.000001),
    make_post(114, "#future", 5, delay=-(10**9)),
    make_post(115, "#past", 5, delay=2 * 10**9 + 0.0005),
    # Session gaps of exactly five minutes, then five minutes plus one microsecond.
    make_post(120, "#spell", 4_700),
    make_post(121, "#spell", 5_000),
    make_post(122, "#spell", 5_300.000001),
    # A spike, eleven tied tags, and arrivals within one millisecond after a long outage.
    make_post(130, "#burst " * 5, 14_399),
    make_post(131, " ".join(f"#tie{letter}" for letter in "kjihgfedcba"), 20_000.0001),
    make_post(132, "last", 20_000.0002, lang=None, user=None),
    make_post(140, "good #here", 40, geo=(0.0, 0.0)),
    make_post(141, "bad", 41, geo=(math.nan, 1.0)),
    make_post(142, "bad", 42, geo=(1.0, None)),
    make_post(143, "bad", 43, geo=(math.inf, 1.0), user=77),
    make_post(144, None, 44, geo=(500.0, -500.0), user=78),
    make_post(145, "", 45, geo=(-125.0, 15.0), user=78, delay=None, lang=""),
]

GEO_LINES = [
    "",
    ",",
    "1",
    "1,2",
    "1,2,",
    "1,2,3,4",
    "1,2,3,4,",
    "1,2,3,4,0",
    "1,2,3,4,1,",
    "1,2,3,4,hi,there",
    "1,2,3,4,2,not a flag",
    '1,2,3,4,0,"quoted, #tag" ,,,',
    " +1.\t,\x01.5e1 ,-7,+7,1,padded",
    "0,0,9223372036854775807,9223372036854775808,0,tie",
    "-0.0,0, 3,4 ,line and\u0085next",
    "1,2\u0085,3,4,not a number",
    "1e999,2,3,4,overflow",
    "1d,2,3,4,suffix",
    "0x1p3,2,3,4,hexadecimal",
    "١,2,3,4,other digits",
    "NaN,2,3,4,nan",
    *["-100.5,33.5,3,4,crowded"] * 40,
    "33.5,-100.5,3,4,swapped",
]

REVIEW_LINES = [
    "",
    "  \t1",
    "     \t0",
    "three spaces   \t1",
    "bare\t1",
    "no label  \t",
    "padded  \t\t 1.0 ",
    "minus zero  \t-0",
    "exponent  \t10e-1  \tignored  \t0",
    "two  \t2",
    "suffix  \t1f",
    "separator  \t1 ",
    "a\tb\u0085c  \t0",
    " good  good bad   \t1",
    "bad good good  \t1",
    "good bad good  \t1",
    "good bad good  \t0",
]

FEED_LINES = [
    "",
    "  ",
    "\t",
    "null",
    "7",
    '[{"id":1,"text":"in an array"}]',
    '{"id":1,"text":"first"}',
    ' {"text":"edited \\u00e9 \\ud83d\\ude00 \\"q\\"","extra":[1,{"id":9}],"id":1} ',
    '{"id":2,"text":"cut"',
    '{"id":2,"text":"cut","user":{"id":1}',
    '{"id":2,"text":"trailing"} debris',
    '{"id":2,"text":"glued"}{"id":3,"text":"glued"}',
    '{"id":2,"text":"extra brace"}}',
    "{'id':2,'text':'single quotes'}",
    '{"id":"2","text":"string id"}',
    '{"id":2.0,"text":"float id"}',
    '{"id":9223372036854775807,"text":""}',
    '{"id":9223372036854775808,"text":"too large"}',
    '{"id":2,"text":5}',
    '{"id":2,"text":{"a":"b"}}',
    '{"id":-4,"text":"t","lang":7,"timestamp_ms":"1","user":[{"id":3}],"geo":{"x":"1","y":2}}',
    '{"quoted":{"id":5,"text":"inner"}}',
    '{"delete":{"id":6}}',
    '{"id":6,"text":"deleted before it came"}',
    '{"id":7,"text":"a post first","delete":{"id":1}}',
    '{"id":8,"delete":{"id":7}}',
    '{"delete":{"id":"1"}}',
    '{"limit":{}}',
    '{"limit":{"missed":"many"}}',
    '{"limit":3}',
    '{"limit":{"missed":-5}}',
]

TABLES = {
    "posts": POSTS,
    "geo_lines": list(enumerate(GEO_LINES, start=-100)),
    "review_lines": list(enumerate(REVIEW_LINES, start=-100)),
    # Arrival order is the reverse of line order.
    "feed_lines": [
        (n, timestamp_at(-140 * n), line)
        for n, line in enumerate(FEED_LINES, start=-100)
    ],
    "geo_centers": [(-5, 9_000.0, 9_000.0), (99, 30.0, 40.0)],
    "term_weights": [
        ("", Decimal("9.000")),
        ("long", Decimal("999.999")),
        ("b", Decimal(0)),
    ],
}

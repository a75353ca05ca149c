"""Synthetic edge-case and malformed rows to add to the sample tables."""

import csv
import json

from tests.support import (
    EXPORT_HEADERS,
    make_archive_row,
    complaint,
    csv_text,
    make_raw_rows,
    feature,
    make_snapshot_file_row,
    utc,
    make_zip_bytes,
)

DATES = [
    "2026-01-31T22:00:00-05:00",
    "2026-02-01 00:30:00+05:30",
    " 2025-09-01T00:00:00Z ",
    "2025-08-31T23:59:59",
    "2026-08-31T20:00:00-04:00",
    "2024-02-29",
    "2025-02-29",
    "2026-13-01",
    "2026-1-5",
    "2026",
    "2026-03-01T24:00:00",
    "2026-03-01T10:00:60",
    "2026-03-01T10:00",
    "2026-03-01T10:00:00.5",
    "2026-03-01Z",
    "2026-03-01\n",
    "\t2026-03-01",
    "0000-01-01",
    "٢٠٢٦-٠٣-٠١",
    "  ",
]

NARRATIVES = [
    "Please see http://a.b/c or mail me@example.org: XXXX charged $250.00 on XX/XX/2025!",
    "I did not authorize this FRAUD; my attorney will sue.",
    "Fraudulent issue, car repossessed, no courtesy",
    "Card XXXX1234 wasn't accepted at the café",
    "URGENT scam, thanks",
    "THIS IS A TERRIBLE SCAM AND NOT GOOD AT ALL!!!!!!",
    "The help was a mistake and nothing more!!!",
    "not never no good, but -- ... very 12 BAD but hardly very kind at last",
    "xxé xx_ éxx 𝐀xx xx𝐀 ²xx (xx) xxhttp://gone x these masks differ",
    "@start end@ a@b @@a a@@ xhttp http www. awww.b c@http://d stays partly readable",
    "anti-fraud éscam 𝐀court urgent_ identity\u00a0theft unable  to pay eviction²",
    'line one\r\nline two\u2028http://x\u00a0kept\u0085a@b\u3000also kept \\ "quoted"',
    "thank thanks thankful complaint complaints please please provided stated",
    " please please thanks xxxx xx received stated httpx consumer fraud ",
    " ab cd ef gh ij kl m ",
    " ab cd ef gh ij kl mn ",
    "İSTANBUL \u212aIND ΣΊΣΥΦΟΣ straße was a GREAT place",
    "the and of to in it is was were they them their",
    "word " * 20_000 + "then foreclosure",
    "a" * 30_000 + " @ " + "x" * 30_000,
    " \t\n",
    "",
]

RAW = make_raw_rows(
    [
        *(
            complaint(f"d{i}", date_received=date_str, date_sent_to_company=DATES[-i])
            for i, date_str in enumerate(DATES)
        ),
        *(
            complaint(f"n{i}", complaint_what_happened=text)
            for i, text in enumerate(NARRATIVES)
        ),
        *(
            complaint(f"c{i}", company=name)
            for i, name in enumerate(
                ["ÉCU", "écu", "écu\t", "écu\u00a0", "😀", "\uffee"]
            )
        ),
        complaint("p1", product="a|b", sub_product="c", issue="x|", sub_issue=None),
        complaint("p2", product="a", sub_product="b|c", issue="x", sub_issue="|"),
        complaint("u1", product="Unknown", state="unknown", submitted_via="Unknown"),
        complaint(
            "u2", company_response="UNKNOWN", timely=" nO ", has_narrative=" TRUE "
        ),
        *[complaint("copied", complaint_what_happened=NARRATIVES[1])] * 40,
        complaint(" copied ", tags="a", zip_code=None, ingested_at=utc("2026-08-01")),
        complaint("copied", tags=None, zip_code="a", ingested_at=utc("2026-03-01")),
        complaint("\u00a0copied\t", ingested_at=utc("2026-04-09T00:00:00.000001")),
        *[dict.fromkeys([*complaint(None), "has_narrative"])] * 2,
        dict.fromkeys([*complaint(None), "has_narrative"], " "),
    ],
    first_row_id=10**12,
)

NUMBERS = [
    "3.0",
    "3.5",
    " +2e0 ",
    ".5",
    "5.",
    "1e400",
    "NaN",
    "-Infinity",
    "0x1",
    "1d",
    "",
    "\t1",
]
FEATURES = [
    *(
        feature(
            f"d{i}",
            sentiment_score=value,
            topic_id=value,
            urgency_flag=value,
            narrative_word_count=value,
        )
        for i, value in enumerate(NUMBERS)
    ),
    *(
        feature(f"n{i}", date_received=date_str, month_start_date=date_str)
        for i, date_str in enumerate(DATES)
    ),
    feature(
        "c0",
        narrative_word_count="2147483648",
        topic_id="-2147483648",
        urgency_flag="2",
    ),
    feature("c1", sentiment_label="  ", topic_name="  ", company=" "),
    feature("c2", sentiment_score="-0.0001", topic_name="Halves"),
    feature("c3", sentiment_score="-0.0002", topic_name="Halves"),
    feature("copied", sentiment_label="negative"),
    feature(" copied"),
    {"complaint_id": ""},
]


def _response_body(*hits):
    return json.dumps({"hits": {"hits": hits}}, indent=1)


def _hit(complaint_id, **fields):
    return {
        "_source": {"complaint_id": complaint_id, "date_received": "2026-09-14"}
        | fields
    }


BODIES = [
    _response_body(
        5,
        None,
        _hit(77, has_narrative="true"),
        {"_source": []},
        [_hit("x")],
        {"_source": {}},
    ),
    _response_body(
        {"_source": "text"},
        _hit(78, has_narrative=[{}]),
        {"_source": [{}]},
        {},
        _hit(79),
    ),
    _response_body(
        _hit(" s1 ", company='"Q" \\ é 😀\n', timely=""),
        _hit("s1", company=None),
        _hit(" "),
    ),
    _response_body(
        _hit("s1", date_received="junk"), _hit("copied", has_narrative=True)
    ),
    _response_body(_hit("cut"))[:-1],
    _response_body(_hit("trailing")) + " and more",
    _response_body(_hit("unbalanced")) + "}",
    _response_body(_hit("single")).replace('"', "'"),
    "[" + _response_body(_hit("wrapped")) + "]",
    '{"hits": {"hits": {"_source": {"complaint_id": "no array"}}}}',
    _response_body(),
    "",
    None,
]
RESPONSES = [
    {"response_id": 10**9 + i, "fetched_at": utc("2026-08-01"), "body_json": body}
    for i, body in enumerate(BODIES)
] * 2

_EDGE_CASE_COMPLAINTS = [
    complaint(
        "\u00a0z1\t", complaint_what_happened='say "hi",\r\n\r\n\\ and\rbye\\', tags='"'
    ),
    complaint("z1", company=" padded ", state="NA", zip_code="00501", tags=" N/A"),
    *(
        complaint(f"z{i}", date_received=date_str)
        for i, date_str in enumerate(DATES, 2)
    ),
    complaint("z3", date_received="2026-05-05"),
    complaint(" "),
    complaint("long", complaint_what_happened='a "b", ' * 40_000),
]
_EXPORT_CSV = csv_text(_EDGE_CASE_COMPLAINTS, EXPORT_HEADERS)
ARCHIVES = [
    make_archive_row(10**6 + i, content)
    for i, content in enumerate(
        [
            make_zip_bytes(
                {
                    "a.txt": "",
                    "in/A.CSV": f"\ufeff\n{_EXPORT_CSV}\n2026-01-01\n",
                    "b.csv": "",
                }
            ),
            make_zip_bytes(
                {
                    "a.csv": csv_text(
                        _EDGE_CASE_COMPLAINTS[:2],
                        EXPORT_HEADERS | {"again": " COMPLAINT--id?"},
                    )
                }
            ),
            make_zip_bytes({"a.csv": csv_text([], EXPORT_HEADERS)}),
            make_zip_bytes({"a.csv": "Product,State\nCard,CA\n"}),
            make_zip_bytes({"a.csv": ""}),
            make_zip_bytes({"a.csv": _EXPORT_CSV.encode() + b"\xff"}),
            make_zip_bytes({"a.txt": _EXPORT_CSV}),
            make_zip_bytes({}),
            make_zip_bytes({"a.csv": _EXPORT_CSV})[:-30],
            b"",
            None,
        ]
    )
]

SNAPSHOT_FILES = [
    make_snapshot_file_row(10**6 + i, f"complaints_raw_{name}.csv", "2025-01-01", text)
    for i, (name, text) in enumerate(
        [
            (
                "quoted",
                "\ufeff" + csv_text(_EDGE_CASE_COMPLAINTS[1:5], quoting=csv.QUOTE_ALL),
            ),
            ("quoted", csv_text([])),
            (
                "ragged",
                "\r\n"
                + csv_text(_EDGE_CASE_COMPLAINTS)
                + "\n \nshort,row\n"
                + "x," * 20
                + '\n""',
            ),
            ("reordered", "extra,complaint_id,product,product\n1,2,3,4\n"),
            ("repeats", csv_text(_EDGE_CASE_COMPLAINTS[:1])),
            ("repeats", csv_text(_EDGE_CASE_COMPLAINTS[1:2], lineterminator="\n")),
            ("void", ""),
            ("without_records", csv_text([])),
        ]
    )
]

TABLES = {
    "raw_complaints": RAW,
    "feature_rows": FEATURES,
    "search_responses": RESPONSES,
    "bulk_archives": ARCHIVES,
    "snapshot_files": SNAPSHOT_FILES,
}

"""Input tables in which nearly every row is an edge case. All data, including malformed text, is synthetic."""

from __future__ import annotations

import json

from tests.support.build import (
    AUDIT_FIELDS,
    timestamp_at,
    entry,
    make_failed_row,
    field,
    make_message,
)

MAIN = "enriched_logs.logs1"
OTHER = "enriched_logs.other"
MISSING = "_no such/täble"

LISTINGS = [
    (1, "p1", {"team": "red", "env": "prod", "cost-center": "c1"}),
    (2, "bare", {}),
    (3, "null", None),
    (
        4,
        "clash",
        {"service": "s3", "project_id": "elsewhere", "seal_id": "seal999", "team": ""},
    ),
    (9, "twice", {"team": "new"}),
    (5, "twice", {"team": "old", "owner": "gone"}),
    (6, "emptied", {"team": "red"}),
    (10, "emptied", None),
    (
        7,
        "quiet",
        {"team": "Équipe/π =1", "cost_center": "c1", "Team": "x", "a.b": "dotted"},
    ),
    (8, "P1 ", {"team": "__HIVE_DEFAULT_PARTITION__"}),
    (11, "long", {"team": "é" * 200}),
    (12, "idle", {"team": "red"}),
]

UPDATES = [
    (
        1,
        "p1",
        timestamp_at(60),
        False,
        {"env": "prod", "cost-center": "c1", "team": "red"},
    ),
    (3, "p1", timestamp_at(120), False, {"team": "blue", "env": "dev"}),
    (3, "p1", timestamp_at(120), False, {"team": "blue", "env": "dev"}),
    (2, "p1", timestamp_at(120), True, None),
    (4, "bare", timestamp_at(10), False, None),
    (5, "bare", timestamp_at(20), True, {"team": "ignored"}),
    (6, "bare", timestamp_at(30), False, {}),
    (7, "twice", timestamp_at(days=1), True, None),
    (8, "clash", timestamp_at(5), False, {"team": "green"}),
    (9, "fresh", timestamp_at(100), True, None),
    (11, "fresh", timestamp_at(700), False, {"team": "second"}),
    (10, "fresh", timestamp_at(700), False, {"team": "first"}),
    (12, "ghost", timestamp_at(1), True, None),
    (14, "brief", timestamp_at(50), False, None),
    (13, "brief", timestamp_at(days=2), True, None),
    (15, "null", timestamp_at(40), False, {"env": "only"}),
    (16, "idle", timestamp_at(1), False, {"team": "pink"}),
    (17, "idle", timestamp_at(days=3), False, {"team": "red"}),
]

_BASE = json.dumps(entry("p1"))
UNREADABLE = [
    None,
    b"",
    b" \n",
    b"\xc3\x28",
    _BASE[:-1].encode() + b',"n":"gepr\xfcft"}',
    _BASE[:-1].encode() + b',"n":"\xed\xa0\xbd"}',
    b"\xef\xbb\xbf" + _BASE.encode(),
    _BASE[:-5],
    _BASE + " x",
    _BASE + ",",
    _BASE + "]",
    _BASE + ",0] tail",
    _BASE + "," + _BASE,
    _BASE + "\n" + _BASE,
    _BASE + "\x00",
    "\x0c" + _BASE,
    f"[{_BASE}]",
    _BASE.replace('"', "'"),
    "null",
    "17",
    '"text"',
    '{"a":NaN}',
    '{"a":-Infinity}',
    '{"a":01}',
    '{"a":1.}',
    '{"a":.0}',
    '{"a":+1}',
    '{"a":1,}',
    "{a:1}",
    '{"a":1 /* note */}',
    '{"a":"raw\nbreak"}',
    '{"a":"\\x41"}',
]


def _make_audit_entry(project_id, index, timestamp, **payload_fields):
    auth_fields = {
        "authenticationInfo": {"principalEmail": f"u{index % 3}@test.example"}
    }
    payload = {
        "serviceName": f"s{index % 2}",
        "methodName": f"m{index % 4}",
        **auth_fields,
        **payload_fields,
    }
    return entry(
        project_id,
        insertId=f"i{index}",
        timestamp=timestamp,
        severity="INFO",
        protoPayload=payload,
    )


TIMES = [
    "2025-03-03T00:00:00Z",
    "2025-03-02T23:58:59.999999999Z",
    "2025-03-02T23:59:00Z",
    "2025-03-03T01:30:00.5+02:00",
    "2025-03-02T16:00:01-08:00",
    "1969-12-31T23:59:59.5Z",
    "2025-02-30T00:00:00Z",
    "2025-03-03T24:00:00Z",
    "2025-03-03T00:00:60Z",
    "2025-03-03T00:00:00",
    "2025-03-03 00:00:00Z",
    "2025-03-03T00:00:00.1234567890Z",
    "2025-03-03T00:00:00Z\n",
    "",
    "0001-01-01T12:00:00.000001Z",
]

RECORDS = [
    "{}",
    f" \t{json.dumps(entry('p1', insertId='pretty'), indent=2)}\r\n",
    '{"resource":{"labels":{"project_id":"nope","project\\u005fid":"p1"}},"severity":"A","severity":"B"}',
    '{"resource":{"labels":{"project_id":"p1"}},"resource":null}',
    '{"resource":{"labels":{"project_id":"p1"}},"w":2.0,"z":[-0.00 ,1e2],"s":"1.0, 2.0}","big":12345678901234567890}',
    '{"resource":{"labels":{"project_id":"p1"}},'
    '"edge":[9223372036854775807,-9223372036854775808],"e":"\\ud83d\\udea7"}',
    {"resource": {}},
    {"resource": "text"},
    {"resource": {"labels": [{"project_id": "p1"}]}},
    {"resource": [{"labels": {"project_id": "p1"}}]},
    entry(None),
    entry(7, insertId=7, timestamp=True, severity=300),
    *map(
        entry,
        (
            "",
            "P1",
            " p1",
            "p1\t",
            "ÉP1",
            "bare",
            "null",
            "twice",
            "emptied",
            "P1 ",
            "long",
            "ghost",
        ),
    ),
    entry("quiet", {"team": "own"}),
    entry("bare", {"team": "own", "env": "enrich", "shard": 3, "void": None}),
    entry("null", {"team": "", "shard": 2.5, "list": ["a"], "env": None}),
    entry("clash", {"service": "s", "team": "own", "seal_id": 999, "list": "a"}),
    entry("p1", {"team": "red"}, attribute_region="inside"),
    entry(
        "p1",
        Severity="case",
        **{"a.b": {"c d": 1, "c-d": 2, "größe": None, "🚧": True}, "": {"": "empty"}},
    ),
    entry(
        "p1",
        **{
            "it's": 1,
            "back\\slash": 2,
            "${env:HOME}": 3,
            "tick`": 4,
            'quote"': 5,
            "a,b;{c}=(d)\n": 6,
        },
    ),
    entry(
        "p1",
        empty={},
        none=None,
        nothing=[],
        nulls=[None],
        mixed=[1, "a", None],
        matrix=[[{"deep": 1}], []],
    ),
    entry(
        "p1",
        items=[
            {"n": 1, "tags": []},
            None,
            {"n": 2.5, "tags": ["x"], "sub": [{"k": {}}]},
        ],
    ),
    entry(
        "p1",
        day="2024-02-29",
        clock=["23:59:59", None],
        stamp="2025-03-03T10:15:00.123+05:30",
        almost="2025-02-29",
    ),
    entry(
        "p1", day=None, clock=[], almost="2025-01-01", late="24:00:00", either={"a": 1}
    ),
    entry(
        "p1",
        either="text",
        httpRequest={"latency": 1},
        protoPayload={"status": {"code": 7}},
    ),
    entry("p1", httpRequest={"latency": 0.25}, protoPayload={"status": {}}),
    entry("p1", severity={"name": "x"}, protoPayload=None),
    entry(
        "p1",
        severity=[],
        protoPayload={"serviceName": 5, "authenticationInfo": {"principalEmail": ""}},
    ),
    entry(
        "p1",
        protoPayload={
            "authorizationInfo": [
                None,
                {"granted": True},
                {"granted": None, "resourceAttributes": {}},
            ]
        },
    ),
    entry(
        "p1",
        protoPayload={
            "authorizationInfo": [{"granted": "true"}, {"permissionType": "READ"}]
        },
    ),
    entry(
        "p1",
        protoPayload={
            "authorizationInfo": [{"permissionType": "READ"}, {"permissionType": None}]
        },
    ),
    entry("p1", protoPayload={"authorizationInfo": [{"hidden": 1}, "text"]}),
    entry("p1", protoPayload={"authorizationInfo": {"granted": True}}),
    entry("p1", protoPayload={"authorizationInfo": [[{"granted": True}]]}),
    entry("p1", {"zone": "z1"}, protoPayload={"authorizationInfo": []}),
    *(
        _make_audit_entry("p1" if index % 3 else "twice", index, timestamp)
        for index, timestamp in enumerate(TIMES)
    ),
]

_ATTRIBUTES = [
    None,
    {},
    {"region": "north", "schema_version": "2"},
    {"Region": "south", "region": ""},
]
_TIMED = [
    *(("p1", seconds) for seconds in (119.999999, 120, 86400 * 5)),
    *(("bare", seconds) for seconds in (19, 20, 30)),
    *(("fresh", seconds) for seconds in (99.999999, 100, 699, 700, 701)),
    ("brief", 0),
    ("quiet", 86400 * 2),
    ("long", 86400 * 2 + 0.000001),
    ("twice", 86400),
]

MESSAGES = [
    *(
        make_message(100 + n, data, timestamp_at(n // 2), "damaged")
        for n, data in enumerate(UNREADABLE)
    ),
    *(
        make_message(
            200 + n,
            data,
            timestamp_at(),
            f"r{n % 9}" if n % 4 else None,
            _ATTRIBUTES[n % 4],
        )
        for n, data in enumerate(RECORDS)
    ),
    *(
        make_message(
            300 + n, entry(key), timestamp_at(seconds), None if seconds > 999 else key
        )
        for n, (key, seconds) in enumerate(_TIMED)
    ),
    make_message(400, _make_audit_entry("p1", 1, TIMES[1]), timestamp_at(-1), "again"),
    make_message(401, _make_audit_entry("p1", 2, TIMES[2]), timestamp_at(), "again"),
]
MESSAGES += MESSAGES[::3] + MESSAGES[::6]

# Schema evolution across one table's time windows: type conflicts, types resolved later and fields with a missing parent.
_EVOLVING_PAYLOADS = [
    (0, {}),
    (
        6,
        {
            "n": 1,
            "either": 1,
            "late": {"kid": 1, "mid": {"leaf": 1}},
            "void": None,
            "shell": {},
            "list": [],
        },
    ),
    (11.999999, {"either": "x", "late": "text", "half": {"x": 1}}),
    (11, {"half": {"x": "one"}}),
    (12, {"n": 1.5}),
    (13, {"either": "x", "late": {"kid": "s", "mid": {"leaf": True}}}),
    (14, {"late": {"mid": 5}}),
    (18, {"void": {"a": 1}}),
    (19, {"shell": {"__unknown__": {"a": 1}, "real": 1}}),
    (24, {"late": {"mid": {"leaf": "s"}}, "half": {"x": 2}}),
    (30, {"v": [1, 2.5], "list": [True], "own": {"__unknown__": 3}}),
    (36, {"matrix": [[1]]}),
    (42, {"matrix": None, "N": "case"}),
    (48, None),
    (54, "[1]"),
    (54, '{"cut":'),
]
_TEXTS = [
    json.dumps(record) if isinstance(record, dict) else record for record in RECORDS
]
FAILED_ROWS = [
    *(
        make_failed_row(n, MISSING, seconds, payload)
        for n, (seconds, payload) in enumerate(_EVOLVING_PAYLOADS)
    ),
    *(make_failed_row(99 - n, MAIN, n * 2, text) for n, text in enumerate(_TEXTS)),
    *(make_failed_row(100 + n, MAIN, -6, _TEXTS[24 + n // 2]) for n in range(8)),
    *(
        make_failed_row(200 + n, OTHER, 3, payload)
        for n, payload in enumerate(
            [
                {
                    "count": 1,
                    "cost": 1,
                    "a.b": {"rows": [1, None]},
                    "names": [1, "x", True],
                },
                {"count": 1.5},
                '{"count":1.0}',
                {"count": 2**63, "cost": 2**64},
                {"count": "1", "cost": "1", "names": "x"},
                {"a.b": {"rows": [1.5]}, "names": [{}]},
                {"a.b": {"rows": []}, "a": {"b": 1}},
                '{"count":-0,"cost":1e-3,"text":"grüß"}',
            ]
        )
    ),
    *(
        make_failed_row(failure_id, "enriched_logs.junk", 0, "junk")
        for failure_id in (300, 10**10, -5, 9 * 10**8, -(2**63))
    ),
]


def _make_stored_entry(
    project_id, index, timestamp, authorization_info=None, **overrides
):
    return {
        **_make_audit_entry(
            project_id, index, timestamp, authorizationInfo=authorization_info
        ),
        **overrides,
    }


_DENIED = {"granted": False, "permission": "read"}
_ENTRIES = [
    {},
    {},
    {
        "resource": {},
        "protoPayload": {
            "requestMetadata": {"callerSuppliedUserAgent": 'a\nb\r"c"\u2028\\ é🚧'}
        },
    },
    {"resource": {"labels": {}}, "insertId": "", "timestamp": ""},
    {"insertId": "i1"},
    {"insertId": "i1"},
    _make_stored_entry(
        "p1",
        1,
        TIMES[0],
        [_DENIED, _DENIED, None, {}, {"granted": True, "permission": "read"}],
    ),
    _make_stored_entry("p1", 1, TIMES[0], [], severity="CHANGED"),
    _make_stored_entry("p1", 2, TIMES[2], [None]),
    _make_stored_entry(
        "idle",
        3,
        TIMES[3],
        [{"granted": None, "permission": "read", "resourceAttributes": {}}],
    ),
    _make_stored_entry("unlisted", 4, TIMES[6], [_DENIED]),
    _make_stored_entry(None, 5, TIMES[5], [_DENIED]),
    *(
        _make_stored_entry(key, 6 + n, TIMES[4], [_DENIED])
        for n, key in enumerate(("bare", "null", "twice", "quiet"))
    ),
    {
        **_make_stored_entry("clash", 10, TIMES[1], [_DENIED]),
        **entry("clash", {"service": "own", "method": ""}),
    },
    *(
        entry(
            "p1",
            protoPayload={
                "authenticationInfo": {"principalEmail": f"U{n % 12}@test.example"}
            },
        )
        for n in range(15)
    ),
]

TABLES = {
    "log_messages": MESSAGES,
    "project_listings": LISTINGS,
    "project_updates": UPDATES,
    "failed_rows": FAILED_ROWS,
    "stored_logs": list(enumerate(_ENTRIES)),
    "table_schemas": [
        (MAIN, json.dumps(AUDIT_FIELDS)),
        ("enriched_logs.unused", json.dumps([field("only", "BOOLEAN")])),
        (
            OTHER,
            json.dumps(
                [
                    field("count", "INTEGER"),
                    field("cost", "FLOAT"),
                    field("names", mode="REPEATED"),
                    field("a.b", "RECORD", field("rows", "INTEGER", mode="REPEATED")),
                ]
            ),
        ),
    ],
}

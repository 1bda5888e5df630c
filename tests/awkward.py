"""Generate a small version of every table in which nearly every value is an edge case.

Values are drawn from short lists, so that ties, boundary values, duplicates and nulls are common.
All values, including the malformed ones, are synthetic test data.
"""

import json
import random
from pathlib import Path

from devicetrail.functions.capabilities import FLAG_CAPABILITIES, STANDARD_CAPABILITIES
from devicetrail.functions.events import TYPED_COLUMN_KEYS
from tests.samples import START_TIME, timestamp_at, write_table

BOM = "\N{BYTE ORDER MARK}"
AGENT_PREFIX = "Browso/5.0 (Handix 9; "
KNOWN_AGENTS = [
    *(
        f"{AGENT_PREFIX}M{model}) Shell/{version}"
        for model in range(4)
        for version in (1, 2)
    ),
    f"{AGENT_PREFIX}砚\N{GRINNING FACE}) Shell/1",
    f"{AGENT_PREFIX}砚\N{FULLWIDTH TILDE}) Shell/1",
    'Quo"ted\\ {agent}, (x)',
    "Crawl/1 (bot)",
    "",
    "-",
]
FAILING_AGENTS = [f"{AGENT_PREFIX}Broken) Shell/1", "Two\nlines"]
UNKNOWN_AGENTS = [
    f"{AGENT_PREFIX}M1) Shell/3",
    f"{AGENT_PREFIX}M",
    f"{AGENT_PREFIX}砚\N{WINKING FACE})",
    KNOWN_AGENTS[0].lower(),
    KNOWN_AGENTS[0] + " ",
    "short ) (",
    "Long/1 (" + "word " * 800 + ")",
]
HEADER_NAMES = [
    *["User-Agent"] * 4,
    "user-agent",
    "Device-Stock-Ua",
    "Device-Stoc\N{KELVIN SIGN}-Ua",
    "X-Operamini-Phone-Ua",
    "X-OPERAMINI-PHONE-UA",
    "X-Ucbrowser-Device-Ua",
    "X-Original-User-Agent",
    "X-Embedded-User-Agent",
    " User-Agent",
    "Host",
    "host",
    "Accept",
    "Video-id",
    "Video_id",
    "device_id",
    "É",
    "",
]
FLAG_VALUES = ["true", "true", "TRUE", "false", "false", "False", "1", "", None]
CAPABILITY_VALUES = {
    "device_id": ["m0", "m0", "m1", "m2", "generic", "", None],
    "complete_device_name": ['A "B", C', " padded ", "two\r\nlines", "#\\", "", None],
    "brand_name": ["Acme", "acme", "Bórea", "砚", "C", "D", "E", "", None],
    "model_name": ["X", "Y", "", None],
    "form_factor": ["Smartphone", "Smartphone", "Tablet", "Desktop", "", None],
    "device_os": ["Handix", "Handix", "Handix", "handix", "", None],
    "device_os_version": ["13.1", "13.10", "9", "", None],
    **dict.fromkeys(FLAG_CAPABILITIES, FLAG_VALUES),
    "resolution_height": [
        "1920",
        "0720",
        "720",
        "1",
        "0",
        "1080.0",
        "1234567890",
        "٣",
        None,
    ],
    "resolution_width": ["1080", "800", "600", "5\n", " 5", "-5", "", None],
    "input_kind": ["touch"],
}
ADDRESSES = ["a", "a", "b", " c ", "d", "e", "f", "g", "unknown", "", "Unknown"]
ADDRESS_CHAINS = ["b,unknown, c", ",d ,c", "e,f", "g,g"]
EVENT_NAMES = ["VIDEO_OK"] * 3 + ["VIDEO_FAILURE"] * 2 + ["video_ok", None]
# Offsets around midnight, window and session boundaries, a DST transition, and the next week.
TIME_OFFSETS_SECONDS = [
    day * 86_400 + second
    for day in (0, 0, 0, 1, 8, 22)
    for second in (-1, 0, 29, 30, 59, 60, 1_800, 3_570, 3_600, 3_601, 5_401, 21_600)
]
MALFORMED_MESSAGES = [
    "",
    " ",
    "null",
    "{}",
    "[null]",
    '["ping"]',
    "[{},1]",
    "[[{}]]",
    "[{}] x",
    "[{}][{}]",
    "[{},]",
    "[{'a':'b'}]",
    '[{"a":"cut',
    f"{BOM}{BOM}[]",
]


class _RandomDataGenerator(random.Random):
    def agent(self) -> str | None:
        return self.choice(
            KNOWN_AGENTS * 4 + FAILING_AGENTS + UNKNOWN_AGENTS * 2 + [None] * 3
        )

    def capabilities(self) -> dict | None:
        if self.random() < 0.1:
            return self.choice([None, {}])
        return {
            name: self.choice(values)
            for name, values in CAPABILITY_VALUES.items()
            if self.random() < 0.95
        }

    def time(self):
        return timestamp_at(
            self.choice(TIME_OFFSETS_SECONDS) + self.choice([0, 0, 0, 1e-6])
        )

    def headers(self) -> list[tuple]:
        return [
            (self.choice(HEADER_NAMES), self.agent()) for _ in range(self.randrange(6))
        ]

    def json_object(self) -> str:
        extra_fields = [
            ("timestamp", 7),
            ("timestamp", 2**63),
            ("timestamp", 1.5),
            ("n", {"a": [True]}),
        ]
        space = self.choice(["", " "])
        ascii_only = self.random() < 0.5
        pairs = (
            f"{json.dumps(name)}:{space}{json.dumps(value, ensure_ascii=ascii_only)}"
            for name, value in self.headers()
            + self.sample(extra_fields, self.randrange(2))
        )
        return "{" + f",{space}".join(pairs) + "}"

    def json_array(self, line_break: str = "") -> str:
        objects = f",{line_break}".join(
            self.json_object() for _ in range(self.randrange(5))
        )
        return f"{self.choice(['', ' ', BOM])}[{objects}]{line_break}"

    def access_line(self) -> str | None:
        targets = ["/", "/a", "/a?b=1", "?x", "/é"]
        target = self.choice(targets)
        referrer_path = self.choice(targets)
        timestamp = self.time().strftime("%d/%b/%Y:%H:%M:%S ") + self.choice(
            ["+0000"] * 5 + ["-0030"]
        )
        fields = [
            self.choice(["h1", "h1", "h1", "H1"]),
            "-",
            self.choice(["-", "ann"]),
            f"[{self.choice([timestamp] * 12 + ['31/Feb/2025:00:00:00 +0000', timestamp.lower(), '] ['])}]",
            f'"{self.choice([f"GET {target} HTTP/1.1"] * 8 + ["", "GET", "GET  /"])}"',
            self.choice(["200", "404", "503", "4040", "0000000200"]),
            self.choice(
                ["-", "0", "7", "007", "4294967296", "9007199254740993", "1" * 19]
            ),
            f'"{self.choice([f"https://site.example{referrer_path}"] * 6 + ["-", "", referrer_path])}"',
            f'"{self.choice([KNOWN_AGENTS[0]] * 2 + ["Crawl/1 (bot)", self.agent()])}"',
        ]
        line = self.choice([" "] * 5 + ["\t", "  ", "\n"]).join(fields)
        return self.choice(
            [line] * 20 + [line + " \r", " " + line, line[:-1], "", None]
        )

    def forensic_line(self) -> str:
        request_id = self.choice(["", "a:b", *map(str, range(60))])
        headers = [f"{name}:{value}" for name, value in self.headers()]
        prefix = self.choice(["+"] * 6 + ["", "++", BOM + "+"])
        request = "|".join(
            [prefix + request_id, self.choice(["GET /a:b", ""]), *headers, "bare"]
        )
        line = self.choice(
            [request] * 6 + [f"-{request_id}"] * 2 + ["", "noise", "a\rb|c"]
        )
        return line.replace("\n", "%0a") + self.choice(["", "", "\r", "\r\r"])

    def video_event(self, event_id: int) -> tuple:
        event_time = self.time()
        received_at = timestamp_at(
            (event_time - START_TIME).total_seconds()
            + self.choice([0, 1, 300, 300.001, -9_000])
        )
        fields = {
            "event_name": self.choice(EVENT_NAMES),
            "video_id": self.choice(["v1", "v1", "v2", "", None]),
            "user_agent": self.agent(),
            "x_operamini_phone_ua": self.choice([None] * 6 + ["", self.agent()]),
            "x_ucbrowser_device_ua": self.choice([None] * 6 + ["", self.agent()]),
            "x_forwarded_for": self.choice([*ADDRESSES, None, *ADDRESS_CHAINS]),
            "accept_language": self.choice(
                ["EN-au", "  de;q=1", "\tfr", "*", "é", "", None]
            ),
            "save_data": self.choice(["on", "On", "on ", None]),
        }
        return (
            event_id,
            self.choice([event_time] * 9 + [None]),
            received_at,
            *map(fields.get, TYPED_COLUMN_KEYS),
        )

    def attributes(self) -> dict | None:
        prefixes = ["http.headers."] * 4 + ["HTTP.Headers.", ""]
        headers = {
            self.choice(prefixes) + name: value for name, value in self.headers()
        }
        stale_keys = [
            "device.brand_name",
            "device.form_factor",
            "device.note",
            "failure.cause",
        ]
        attributes = headers | dict.fromkeys(
            self.sample(stale_keys, self.randrange(3)), "old"
        )
        return self.choice([attributes] * 9 + [None])


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = _RandomDataGenerator(seed)
    for name, rows in (
        _generate_lookup_tables(rng)
        | _generate_event_tables(rng)
        | _generate_log_tables(rng)
    ).items():
        rng.shuffle(rows)
        write_table(output_dir, name, rows)
    return str(output_dir)


def _generate_lookup_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    capabilities_by_agent = {agent: rng.capabilities() for agent in KNOWN_AGENTS}
    capabilities_by_agent["Crawl/1 (bot)"] = {"is_robot": "True"}
    for agent, version in zip(KNOWN_AGENTS, ["13.1", "13.10", "9"]):
        capabilities_by_agent[agent] = {
            "device_id": "m0",
            "device_os": "Handix",
            "device_os_version": version,
        }
    catalog = [
        (agent, capabilities, rng.choice([None, ""]))
        for agent, capabilities in capabilities_by_agent.items()
    ]
    catalog += [(agent, rng.capabilities(), "Timed out") for agent in FAILING_AGENTS]

    errors = [None, None, "", "No"]
    updates = [
        (update_id, rng.agent(), rng.capabilities(), rng.choice(errors), rng.time())
        for update_id in range(-5, 45)
    ]
    reordered = dict(reversed(capabilities_by_agent[KNOWN_AGENTS[1]].items()))
    updates += [
        (50, KNOWN_AGENTS[1], reordered, "", timestamp_at(3e6)),
        (51, None, {}, None, timestamp_at(0)),
    ]

    patterns = [
        r"M1\)",
        "M[0-9]",
        r"M1\)",
        "^short",
        "never",
        "(unclosed",
        None,
        "砚",
        r"'\$\{x\}",
    ]
    return {
        "agent_catalog": catalog,
        "catalog_updates": updates + updates[-8:],
        "detection_rules": [
            (i * 2**33 - 3, pattern, rng.capabilities())
            for i, pattern in enumerate(patterns)
        ],
        "capability_records": [
            (
                record_id,
                *(
                    rng.choice(CAPABILITY_VALUES[name])
                    for name in STANDARD_CAPABILITIES
                ),
            )
            for record_id in range(500)
        ],
    }


def _generate_event_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    events = [rng.video_event(event_id) for event_id in range(-5, 600)]
    messages = [None, *MALFORMED_MESSAGES, *(rng.json_array() for _ in range(120))]
    arrays = [*MALFORMED_MESSAGES, *(rng.json_array("\r\n") for _ in range(20))]
    objects = [
        rng.choice(["", BOM, "\n"])
        + rng.choice(["", " ", "\r\n"]).join(
            rng.json_object() for _ in range(rng.randrange(6))
        )
        + rng.choice(["", "\n", '{"cut', ",{}", "}{}", "[]{}", "{x}{}"])
        for _ in range(30)
    ]
    files = [("array", text) for text in arrays] + [
        ("objects", text) for text in objects
    ]
    edge_case_headers = [[], [], [None], [(None, KNOWN_AGENTS[0])]]
    return {
        "video_events": events + events[:40] * 2,
        "event_messages": [
            (message_id, rng.time(), text)
            for message_id, text in enumerate(messages, -3)
        ],
        "event_files": [(file_id, *file) for file_id, file in enumerate(files, -20)],
        "http_requests": [
            (0, rng.time(), None),
            *(
                (i, rng.time(), rng.headers() + rng.choice(edge_case_headers))
                for i in range(1, 200)
            ),
        ],
        "flow_records": [
            (
                record_id,
                rng.time(),
                rng.attributes(),
                rng.choice([None, b"", b"\xff\x00"]),
            )
            for record_id in range(200)
        ],
    }


def _generate_log_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    epoch = int(START_TIME.timestamp())
    index_times = [
        epoch + offset + delay
        for offset in TIME_OFFSETS_SECONDS
        for delay in (0, 300, 301)
    ]
    indexes = ["main"] * 6 + ["Main", "", "new/é=1"]
    line_counts = {
        "logs/a.log": 150,
        "logs/b (old).log": 40,
        "../é:*": 9,
        "_one": 1,
        "two": 2,
        "": 5,
    }
    return {
        "access_log": [
            (row_id, rng.choice(indexes), rng.choice(index_times), rng.access_line())
            for row_id in range(-5, 700)
        ],
        "forensic_log": [
            (path, 7 * i, rng.forensic_line())
            for path, line_count in line_counts.items()
            for i in range(line_count)
        ],
        "ingest_progress": [
            ("main", epoch + 1_800),
            ("Main", epoch * 2),
            ("", 0),
            ("logs/a.log", 70),
            ("logs/b (old).log", 41),
            ("two", 2),
            ("_one", -1),
            ("gone", 3),
        ],
    }

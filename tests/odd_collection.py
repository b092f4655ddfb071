"""A small synthetic test dataset made up mostly of edge cases.

Values are sampled from small pools, so that nulls, empty strings, ties, duplicates and multi-valued
keys occur in every combination. The malformed response bodies are intentional.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from letterweave import vocabulary as v
from letterweave.conventions import SENTINELS
from tests.builders import response_body, statement, term

NO_LANGUAGE = SENTINELS["language"]
NO_PLACE = SENTINELS["sending_place"]

# The last two values of each list sort differently in code point order and UTF-16 order.
LAYERS = ["A", "A (Word files)", "B", "b", "C, 'c'", "", "Å", "\uffee", "\U0001f600"]
ACTORS = ["p1", "p1", "p1", "p2", "p2", "P2", "p3", "", " ", "\uffee", "\U0001f600"]
DATES = [
    *[
        "1850-03-07",
        "7.3.1850",
        " 1850/3/7\u00a0",
        "1850-03-07 00:00:00",
        "1852-02-29",
        "1.1.0850",
    ],
    *[
        "1850",
        "[1850]",
        "1850-00-00",
        "0.0.1850",
        "0000",
        "1850-55",
        "1850-03",
        "0000-1851",
    ],
    *["1849 – 1852", "s.a.", "ca. 1850", "noin 18??", "", "\t", None],
]
PLACES = ["Ax", "By", "Ax;By", f"By;{NO_PLACE}", NO_PLACE, "", ";", " Ax", None]
LANGUAGES = ["l1", "l1", "l2", "l1;l2", f"l1;{NO_LANGUAGE}", NO_LANGUAGE, "", None]
LINKS = [
    f"http://{site}.example/{n}"
    for site in ("alumni", "biography", "wiki")
    for n in range(9)
]
NUMBERS = [
    "1",
    "+1",
    "01",
    "-2",
    "3.0",
    "",
    " 4",
    "5\n",
    "n/a",
    "\u0663",
    "9223372036854775808",
]
DATE_TIMES = [
    *[
        "1850-03-07T12:00:00",
        "1851-02-31T00:00:00",
        "1850-03-07T12:00:00Z",
        "1850-03-07T24:00:00",
    ],
    *[
        "1850-00-00T00:00:00",
        "0000-01-01T00:00:00",
        "1582-10-10T00:00:00",
        "1850-03-07",
        "18??",
    ],
    *["1850-02-30", "1850-03-07T12:00:00\n", " 1850-03-07", "1850-3-7", ""],
]
MIDNIGHT = datetime(2025, 3, 2, tzinfo=timezone.utc)
TIMESTAMPS = [
    MIDNIGHT + timedelta(hours=h, microseconds=m) for h in (0, 20) for m in (-1, 0)
]


def _generate_edge(rng: random.Random, n_letters: int) -> dict:
    def sample_actor() -> str | None:
        return rng.choice(
            [*ACTORS, None, None, f"q{rng.randrange(25)}", f"q{rng.randrange(25)}"]
        )

    return {
        "evt": rng.choice(["", *(f"e{n}" for n in range(n_letters))]),
        "date": rng.choice(DATES),
        "datasource": rng.choice(LAYERS[: rng.randint(1, len(LAYERS))]),
        "fonds": rng.choice(["f", "F", "", "two\nlines", None]),
        "year": rng.choice(["1850", "1700", "1850\n", "18??", "", None]),
        "source": sample_actor(),
        "target": sample_actor(),
        "sending_place": rng.choice(PLACES),
        "target_place": rng.choice(PLACES),
        "language": rng.choice(LANGUAGES),
    }


def _generate_edges(rng: random.Random) -> list[dict]:
    rows = [_generate_edge(rng, 300) for _ in range(500)]
    rows.append({"evt": "unknown ends", "datasource": "no actors"})
    rows.append(
        {"evt": "loop", "datasource": "lonely", "source": "self", "target": "self"}
    )
    return rows + rng.choices(rows, k=60)


def _generate_feed(rng: random.Random, edges: list[dict]) -> list[dict]:
    rows = [
        _generate_edge(rng, 60) | {"fetched_at": rng.choice(TIMESTAMPS)}
        for _ in range(150)
    ]
    for i in range(40):
        new_ids = {"evt": f"n{i % 25}", "source": f"r{i % 15}"}
        rows.append(
            _generate_edge(rng, 1) | new_ids | {"fetched_at": rng.choice(TIMESTAMPS)}
        )
    unchanged_ids = {f"e{n}" for n in range(100, 120)}
    rows += [
        row | {"fetched_at": MIDNIGHT} for row in edges if row["evt"] in unchanged_ids
    ]
    rng.shuffle(rows)
    rows = [row | {"feed_id": feed_id} for feed_id, row in enumerate(rows)]
    return rows + rng.choices(rows, k=30)


def _generate_nodes(rng: random.Random) -> list[dict]:
    def sample_delimited(pool: list[str]) -> str | None:
        return rng.choice(
            [None, *[";".join(rng.choices(pool, k=rng.randrange(4)))] * 4]
        )

    def sample_degree() -> int | None:
        return rng.choice([None, 0, 1, 5, 9, 60, 500])

    return [
        {
            "person": rng.choice([*ACTORS, *(f"q{n}" for n in range(10, 50))]),
            "label": f"name {i}",
            "type": rng.choice(["Person", "Person", "person", "Family", None]),
            "birthyear": rng.choice([None, 1800, 1851]),
            "deathyear": rng.choice([None, 1849, 9999]),
            "birthplace": rng.choice(PLACES),
            "occupations": sample_delimited(["clerk", " pilot", ""]),
            "out_degree": sample_degree(),
            "in_degree": sample_degree(),
            "floruit": rng.choice([None, "1840-1860", "fl. 1855", "?"]),
            "gender": rng.choice(
                ["Male", "Unknown", "unknown", "> Not applicable", "", None]
            ),
            "sources": sample_delimited([*LAYERS, " A", "only here"]),
            "links": sample_delimited(
                [*LINKS, "", "https://wiki.example/1", "see http://wikiXexample"]
            ),
        }
        for i in range(60)
    ]


def _generate_triples(rng: random.Random) -> list[dict]:
    def make_ids(prefix: str, count: int) -> list[str]:
        return [f"{prefix}{i}" for i in range(count)]

    archives = ["http://kg.example/sources/s01", *make_ids("archive", 6)]
    letters = make_ids("letter", 60)
    records = make_ids("record", 12)
    proxies = make_ids("proxy", 40)
    actors = make_ids("actor", 22)
    spans = make_ids("_:span", 16)
    entities = make_ids("thing", 8)
    texts = [
        "Ax",
        "ax",
        "By",
        "",
        NO_PLACE,
        "Name, A.",
        "A Name",
        "\uffee",
        "\U0001f600",
    ]
    dates = [date for date in DATES if date is not None]
    shapes = [
        (
            letters,
            {
                v.TYPE: [v.LETTER],
                v.SOURCE: archives,
                v.METADATA: records,
                v.FONDS: texts,
            },
        ),
        (letters, {v.AUTHOR: proxies, v.RECIPIENT: proxies, v.ESTIMATED_YEAR: NUMBERS}),
        (
            letters,
            {
                v.SENT_FROM: entities,
                v.SENT_TO: entities,
                v.LANGUAGE: ["l1", "", NO_LANGUAGE],
            },
        ),
        (records, {v.TYPE: [v.RECORD], v.SOURCE: archives[:-1], v.SENDING_DATE: dates}),
        (
            proxies,
            {
                v.PROXY_FOR: actors,
                v.SOURCE: archives,
                v.TYPE: entities,
                v.OCCUPATION: entities,
            },
        ),
        (
            proxies,
            {v.BIRTH: spans, v.DEATH: spans, v.BORN_IN: entities, v.DIED_AT: entities},
        ),
        (
            actors,
            {v.TYPE: [v.ACTOR], v.GENDER: entities, v.SAME_AS: LINKS, v.FLORUIT: texts},
        ),
        (
            actors,
            {v.OUT_DEGREE: NUMBERS, v.IN_DEGREE: NUMBERS, v.CORRESPONDENCES: NUMBERS},
        ),
        (spans, {v.SPAN_BEGIN: DATE_TIMES, v.SPAN_END: DATE_TIMES}),
    ]
    rows = []
    for subjects, objects_by_predicate in shapes:
        for subject in subjects:
            for predicate, objects in objects_by_predicate.items():
                for value in rng.choices(objects, k=rng.choice([0, 1, 1, 1, 2, 3])):
                    datatype = (
                        rng.choice(["xsd:dateTime", "xsd:date"])
                        if subject in spans
                        else None
                    )
                    rows.append(statement(subject, predicate, value, datatype=datatype))
    for subject in (*archives, *entities, *proxies):
        for name in rng.choices(
            LAYERS[:4] if subject in archives else texts, k=rng.randint(1, 3)
        ):
            rows.append(
                statement(
                    subject, v.LABEL, name, rng.choice(["en", "en", "en-GB", None])
                )
            )
    rows.append(statement(archives[0], v.LABEL, "A", "en"))
    noise_rows = [row | {"s": rng.choice(rows)["s"]} for row in rng.choices(rows, k=80)]
    return rows + noise_rows + rng.choices(rows, k=80)


def _generate_responses(rng: random.Random) -> list[dict]:
    def sample_term() -> dict:
        datatype, pool = rng.choice(
            [
                (None, ["a\x01b", "", "ä\n\U0001f600", *NUMBERS[:3]]),
                ("xsd:integer", NUMBERS),
                ("xsd:decimal", [*NUMBERS, "1.", "-.5", ".", "1e3", "1.2.3", "NaN"]),
                ("xsd:date", DATE_TIMES),
                ("xsd:dateTime", DATE_TIMES),
                ("xsd:string", ["a;b", ";", "", "a\x01"]),
                ("xsd:gYear", ["1850", "\x01"]),
            ]
        )
        return term(rng.choice(pool), datatype)

    def sample_binding() -> dict:
        names = "evt year date birthyear out_degree label sources born died latitude roles".split()
        binding = {name: sample_term() for name in names if rng.random() < 0.6}
        return binding | (
            {"person": term(rng.choice(ACTORS))} if rng.random() < 0.9 else {}
        )

    valid = [
        response_body(*(sample_binding() for _ in range(rng.randrange(6))))
        for _ in range(50)
    ]
    malformed = [
        None,
        "",
        "<html>",
        "null",
        valid[1][:-1],
        valid[1] + "}",
        valid[1] + " x",
    ]
    malformed += [f"[{valid[1]}]", '{"error": "busy"}', '{"results": {"bindings": {}}}']
    malformed += ["{'results': {'bindings': []}}"]
    return [
        {
            "doc_id": doc_id,
            "request": rng.choice(
                ["letters", "actor_info", "actor_attributes", "life_spans", ""]
            ),
            "fetched_at": rng.choice(TIMESTAMPS),
            "body": body,
        }
        for doc_id, body in enumerate(valid + malformed * 2 + valid[:20])
    ]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    edges = _generate_edges(rng)
    graph = _generate_triples(rng)
    return {
        "triples": graph[50:],
        "vocab_triples": graph[:100],
        "result_docs": _generate_responses(rng),
        "letter_edges": edges,
        "letter_feed": _generate_feed(rng, edges),
        "actor_nodes": _generate_nodes(rng),
        "actor_lists": [
            {"list_name": rng.choice(["x", "", "y"]), "person": person}
            for person in ["p3", "p3", "p3", "", "q1", "q2", "self", "nobody"]
        ],
        "duplicate_reviews": [
            {
                "review_id": review_id,
                "evt_a": f"e{rng.randrange(30)}",
                "evt_b": f"e{rng.randrange(30)}",
                "same_letter": rng.choice([True, False, None]),
            }
            for review_id in range(60)
        ],
        "source_labels": [
            {"datasource": name, "short_label": label}
            for name, label in zip(LAYERS, ["one", "one", "b", "two", "one", "Å"])
        ],
    }

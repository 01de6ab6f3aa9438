"""Generate a small wiki dataset in which nearly every row is an edge case.

All data is synthetic, including the malformed markup and JSON. Values are sampled from short
lists so that ties, duplicates, nulls and key collisions occur in every combination.
"""

import json
import math
import random

from tests.support import at

IDS = ["1", "2", "9", "10", "11", "100", "007", "42", "43", "44", "45", "46"]
SPACES = ["DOCS", "docs", "DOCS ", "", "~a&b", "GONE"]
LABELS = ["a", "A", " a", "", None, "é", "b"]
TITLES = [None, "", " ", "Home", "home", "A > B", "Straße 🧭", "Answer: no", "100%s"]
WHITESPACE = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\N{EM SPACE}",
]
WORDS = [
    "the",
    "The",
    "TK-7",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "🚧",
    "ｅ",
    "Жар",
    "$1",
    "\\",
]
WORDS += ["a\N{ZERO WIDTH SPACE}b", "Answer:", "Content:", "<|endoftext|>"]
MARKUP_FRAGMENTS = [
    *(
        "<p>",
        "</P>",
        "<br\N{EM SPACE}/>",
        "<li class='x'>",
        "<link rel=x>",
        "<>",
        "<",
        ">",
    ),
    *(
        "<h1>",
        "<H2 id=x>",
        "<h3\xa0>",
        "<h7>",
        "</h1>",
        "</H6>",
        "<![CDATA[a > b]]>",
        "<li",
    ),
    *(
        "&amp;lt;",
        "&lt;b&gt;",
        "&copy",
        "&notit;",
        "&#150;",
        "&#x1F6A7",
        "&#0;",
        "&nbsp;",
        "&am",
    ),
    *(f'<a href="/wiki/pages/{id_}#top">' for id_ in [*IDS, "404"]),
    *('<a HREF="/wiki/pages/1">', "</td>"),
]
TIMESTAMP_STRINGS = [
    None,
    "",
    "unknown",
    "2024",
    "10:00",
    "2024-02-30T00:00:00Z",
    "2024-06-03",
]
TIMESTAMP_STRINGS += [
    "2024-06-03T00:30:00",
    "2024-06-03T01:30:00.000+01:00",
    "2024-06-02T23:59:59.5-05:30",
]
TIMESTAMP_STRINGS += ["1969-12-31T23:59:59.999Z", "2024-06-03T00:00:00.000001Z"]
TIMESTAMPS = [at(minutes=m) for m in (-1, 0, 30, 60, 91, 330, 60 * 24 * 7)]
TIMESTAMPS += [at(minutes=60, microseconds=1), at(minutes=121, microseconds=1)]


def generate_edge_case_wiki(seed: int = 0) -> dict[str, list[dict]]:
    return _WikiDataGenerator(seed).tables()


class _WikiDataGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        self.directions = [[self.gauss() for _ in range(64)] for _ in range(24)]
        self.bodies = [None, "", *(self.markup() for _ in range(12))]
        self.questions = [None, "", "\xa0", "the TK-7", " THE\ttk-7 "]
        self.questions += [self.text(1030), self.text(4)]
        chunk_ids = [f"c{n}" for n in range(36)] + ["C1", "c1 ", "ｅ", "🚧"]
        self.known_or_not = [*chunk_ids, "lost", ""]
        hit_keys = [
            (ask_id, rank)
            for ask_id in range(3, 44)
            for rank in self.sample(range(8), 5)
        ]
        return {
            "wiki_spaces": [
                {"space_key": key, "space_type": self.one(None, "team", "unknown", "")}
                for key in [*SPACES[:-1], "NEVER ASKED"]
            ],
            "api_responses": self.responses(),
            "raw_pages": [
                {
                    "raw_id": n,
                    "space_key": self.choice(SPACES),
                    "payload": self.payload(),
                }
                for n in range(150)
            ],
            "landed_pages": [self.landed_page(n) for n in range(90)],
            "stored_pages": [
                self.stored_page(id_) for id_ in [*IDS[2:], "7", "70", "71", "72"]
            ],
            "stored_hierarchy": [
                {
                    "page_id": page_id,
                    "ancestor_id": ancestor_id,
                    "level": self.randint(1, 3),
                }
                for page_id in [*IDS, "7", "70"]
                for ancestor_id in self.sample([*IDS, "7", "70"], self.randint(0, 4))
            ],
            "wiki_chunks": self.with_copies([self.chunk(id_) for id_ in chunk_ids]),
            "chunk_embeddings": [
                self.stored_vector(n) for n in self.sample(range(90), 90)
            ],
            "questions": [self.question(n) for n in range(40)],
            "ask_log": self.with_copies([self.ask(n) for n in range(40)]),
            "ask_hits": self.with_copies([self.hit(*key) for key in hit_keys]),
            "documents": [
                {
                    "doc_id": n,
                    "text": self.choice(self.questions),
                    "source": self.one(None, "web"),
                }
                for n in range(14)
            ],
            "benchmark": [
                {"item_id": n, "text": text} for n, text in enumerate(self.questions)
            ],
        }

    def one(self, *options):
        return self.choice(options)

    def some(self, factory, max_count=4):
        return [factory() for _ in range(self.randint(0, max_count))]

    def usually(self, value, *alternatives):
        return value if self.random() < 0.8 else self.choice(alternatives or [None])

    def with_copies(self, rows):
        return rows + self.choices(rows, k=len(rows) // 3)

    def text(self, num_words):
        return (
            "".join(
                self.choice(WHITESPACE) + self.choice(WORDS) for _ in range(num_words)
            )
            + "\n"
        )

    def markup(self):
        fragments = self.some(
            lambda: self.choice(MARKUP_FRAGMENTS) + self.one("", self.text(1)), 25
        )
        return "".join(fragments) + self.text(self.one(0, 3, 380))

    def vector(self):
        scale = self.one(1, 1, 4, -1, 2.0**-100, 2.0**100)
        valid = [scale * x for x in self.choice(self.directions)]
        invalid = [
            [bad_value, *valid[1:]]
            for bad_value in (None, math.nan, math.inf, -math.inf)
        ]
        return self.usually(
            valid, None, [], [0.0] * 64, [-0.0] * 64, valid[1:], [*valid, 1], *invalid
        )

    def ancestors(self):
        def make_ancestor():
            return {
                "id": self.usually(self.choice(IDS), None, ""),
                "title": self.choice(TITLES),
            }

        return self.some(lambda: self.usually(make_ancestor()))

    def loose(self, **fields):
        """Return a JSON object with some keys missing and some values of the wrong type."""
        bad_values = (None, "", 0, "0", 7, 2.5, False, True, [], {}, '{"id": "5"}')
        keys = [
            key
            for key in self.sample(sorted(fields), len(fields))
            if self.random() < 0.93
        ]
        return {
            key: fields[key] if self.random() < 0.85 else self.choice(bad_values)
            for key in keys
        }

    def json_page(self):
        def make_ancestor():
            return self.usually(
                self.loose(id=self.choice(IDS), title="Up"), None, "junk"
            )

        labels = self.some(
            lambda: self.usually(self.loose(name=self.choice(LABELS)), None, 3)
        )
        return self.loose(
            id=self.choice([*IDS, 42]),
            title=self.choice(TITLES),
            body=self.loose(storage=self.loose(value=self.choice(self.bodies))),
            ancestors=self.some(make_ancestor),
            space=self.loose(name="Docs"),
            metadata=self.loose(labels=self.loose(results=labels)),
            version=self.loose(
                number=self.randint(-1, 2), when=self.choice(TIMESTAMP_STRINGS)
            ),
        )

    def item(self):
        if self.random() < 0.5:
            return self.usually(
                self.json_page(), None, 5, "text", {}, [self.json_page()]
            )
        keys = self.sample(["z", "a", "result", "data", "Data", "page", 'a"b', "ID"], 3)
        return {
            key: self.one(
                self.json_page(), [None, self.json_page()], {"x": self.json_page()}, ""
            )
            for key in keys
        }

    def payload(self):
        value = self.usually(self.item(), self.some(self.item))
        text = json.dumps(
            value, ensure_ascii=self.one(True, False), indent=self.one(None, 1)
        )
        return self.usually(
            text, None, "", text[:-1], f"{text}]", f"{text},1", f" {text}\n", "[ ]"
        )

    def responses(self):
        def make_body(min_items=1, max_items=4):
            return json.dumps(
                {
                    "results": [
                        self.item() for _ in range(self.randint(min_items, max_items))
                    ]
                }
            )

        attempts = [
            ("DOCS", 0, 200, make_body(20, 20)),
            ("DOCS", 100, 200, make_body(0, 0)),
        ]
        for space in SPACES[1:]:
            for offset in self.choices([0, 0, 0, 100, 100, 200, 300, 50, -100], k=10):
                body = make_body()
                malformed = (
                    None,
                    body[:-1],
                    f"{body}}}",
                    "<html>",
                    '{"results": null}',
                    f"[{body}]",
                )
                body = self.usually(self.usually(body, make_body(0, 0)), *malformed)
                attempts.append((space, offset, self.usually(200, None, 429), body))
        self.shuffle(attempts)
        columns = (
            "response_id",
            "fetched_at",
            "space_key",
            "start_offset",
            "http_status",
            "body",
        )
        return [
            dict(zip(columns, (n, at(), *row), strict=True))
            for n, row in enumerate(attempts)
        ]

    def landed_page(self, record_id):
        labels = self.some(lambda: self.usually({"name": self.choice(LABELS)}))
        body = self.usually(self.choice(self.bodies), self.bodies[2])
        version = {
            "number": self.one(None, 0, 1, 2),
            "when": self.choice(TIMESTAMP_STRINGS),
        }
        return {
            "record_id": record_id,
            "load_id": self.one(-1, 2, 7),
            "space_key": self.usually("DOCS", *SPACES),
            "fetched_at": self.choice(TIMESTAMPS),
            "id": self.usually(self.choice(IDS[:-1])),
            "title": self.usually("Home", *TITLES),
            "body": self.usually({"storage": {"value": body}}, None, {"storage": None}),
            "ancestors": self.usually(self.ancestors()),
            "space": self.usually({"name": self.choice(TITLES)}),
            "metadata": self.usually(
                {"labels": self.usually({"results": self.usually(labels)})}
            ),
            "version": self.usually(version),
        }

    def stored_page(self, page_id):
        return {
            "id": page_id,
            "title": self.choice(TITLES),
            "content": self.text(self.one(0, 1, 40, 200, 201, 360, 361)),
            "ancestors": self.ancestors(),
            "parent_id": self.usually(self.choice(IDS), None, page_id),
            "space_key": self.one("DOCS", self.choice(SPACES)),
            "labels": self.some(lambda: self.choice(LABELS)),
            "version": self.one(None, 0, 1, 5),
            "updated": self.usually(self.choice(TIMESTAMPS)),
        }

    def chunk(self, chunk_id):
        return {
            "chunk_id": chunk_id,
            "title": self.choice(TITLES),
            "chunk_text": self.usually(self.text(self.one(0, 2, 5, 250, 600))),
            "document_id": self.choice([*IDS[:6], "7", "70"]),
            "chunk_index": self.randint(0, 6),
            "built_at": self.choice(TIMESTAMPS),
        }

    def stored_vector(self, vector_id):
        return {
            "vector_id": vector_id,
            "chunk_id": self.choice([*self.known_or_not, None]),
            "embedding": self.vector(),
            "embedded_at": self.choice(TIMESTAMPS),
        }

    def question(self, question_id):
        return {
            "question_id": question_id,
            "question": self.choice(self.questions),
            "embedding": self.vector(),
            "space_key": self.one(None, self.choice(SPACES)),
            "label_name": self.one(None, self.choice(LABELS)),
            "root_page_id": self.usually(self.choice(IDS)),
        }

    def ask(self, ask_id):
        return self.question(ask_id) | {
            "ask_id": ask_id,
            "asked_at": self.choice(TIMESTAMPS),
            "user_id": self.one(None, 0, 1, 2, 3),
            "model_output": self.usually(
                self.text(8), None, "", "Answer:", "Answer:Answer: x\x1c"
            ),
        }

    def hit(self, ask_id, rank):
        return {
            "ask_id": ask_id,
            "hit_rank": rank,
            "chunk_id": self.choice(self.known_or_not),
            "score": self.usually(self.random(), None, math.nan, math.inf, 1e300),
            "helpful": self.one(None, None, True, False, False),
            "rated_at": self.usually(self.choice(TIMESTAMPS)),
        }

"""Credentials and personal data found with SQL functions, against plain searches over random texts."""

from __future__ import annotations

import random
import re

import pytest

from ratecraft.llm import credentials, privacy

# Invented pieces that are joined at random; every credential and address is made up for these tests.
SECRETS = ["password", "Api_Key", "SECRET", "token", '"', "'", " ", "  ", ":", "=", "hunter2hunter2", "abc", "AKIA", "ABCDEFGH1234", "0123456789abcdef",
           "deadbeef" * 4, "/", ".", "-", "é", "漢", "\n", "\t", "K", "ſ"]
PERSONAL = ["ana", "@", "example", ".com", ".", "-", "_", "%", "+", "10.0.0.1", "256.1.1.1", "1.2.3.4.5", "4111111111111111", "4111 1111 1111 1111",
            "4111-1111", "33 1 23 45 67", "(0)", " ", "  ", "7", "é", "漢", "\n", "00", "٣"]


def luhn(number: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


CREDENTIALS = {
    "assign": (r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}
PERSONAL_DATA = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m[0])) <= 15),
}


def search(text: str | None, kinds: dict) -> list[tuple]:
    return sorted((kind, m.start(), m.end()) for kind, (pattern, passes) in kinds.items() for m in re.finditer(pattern, text or "") if passes(m))


@pytest.mark.parametrize(
    "pieces, kinds, scan, column",
    [(SECRETS, CREDENTIALS, credentials.scan_secrets, "strong"), (PERSONAL, PERSONAL_DATA, privacy.find_personal_data, "base")],
    ids=["credentials", "personal data"],
)
def test_spans_equal_a_plain_search(spark, pieces, kinds, scan, column):
    draw = random.Random(6)
    texts = [None, "", *("".join(draw.choices(pieces, k=draw.randrange(1, 25))) for _ in range(6000))]
    rows = [*enumerate(texts), (0, None), (5, texts[5])]
    found = scan(spark.createDataFrame(rows, "doc_id long, text string")).select("row", column).collect()
    assert len(found) == len(rows) and len({kind for text in texts for kind, *_ in search(text, kinds)}) == len(kinds)
    wrong = [row["row"]["text"] for row in found if sorted((s["kind"], s["start"], s["end"]) for s in row[column]) != search(row["row"]["text"], kinds)]
    assert wrong == []

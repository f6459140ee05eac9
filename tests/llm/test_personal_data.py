"""What the rules find against the plain patterns, and words of any length."""

import random
import re

import pyarrow as pa

from restledger.llm.personal_data import KINDS, N_SHAPES, luhn, rule_spans, word_shapes
from restledger.llm.words import Words

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    tests = [
        (EMAIL, lambda m: True),
        (IP, lambda m: all(int(p) <= 255 for p in m.group().split("."))),
        (CARD, lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (PHONE, lambda m: 10 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, fits) in enumerate(tests) for m in pattern.finditer(text) if fits(m))


def test_rules_equal_the_plain_patterns_on_random_texts():
    rng = random.Random(4)
    # Made up: pieces of numbers and addresses in any order.
    pieces = ["1", "25", "255", "300", "4111111111111111", "+1", "+", ".", "-", " ", "(", ")", "@", "a", "b.c", "%", "é", "\n", "000", "7.25.", "8.1"]
    found = set()
    for _ in range(40_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 25)))
        assert rule_spans(text) == _plain(text), text
        found.update(k for _, k, _ in rule_spans(text))
    assert found == set(range(len(KINDS)))


def test_a_phone_number_of_single_digits():
    text = "call +1 (2) (3) (4) (5) (6) (7) (8) (9) 0"  # made up
    assert rule_spans(text) == [(5, 3, len(text))]


def test_long_words_have_shapes_like_short_ones():
    shapes = lambda *texts: word_shapes(Words(pa.array(texts))).tolist()
    assert shapes("x" * 5000, "7" * 5000, "7" * 40 + "@", "7" * 4000 + "@") == shapes("x", "7" * 40, "7" * 40 + "@", "7" * 40 + "@")
    assert max(shapes("7" * 3000 + ".-+@a" * 2000)) < N_SHAPES

"""Personal data found by patterns and by the tagger.  All addresses, numbers and passwords are made up for the tests."""

import hashlib
import random
import re

import pytest

from playmart.llm import labelled_spans, personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


@pytest.fixture(scope="module")
def tagger():
    return personal_data.default_tagger()


def found(text, tagger):
    [(_, spans)] = personal_data.find_spans([text], tagger)
    return [(kind, text[start:end]) for kind, start, end in spans]


@pytest.mark.parametrize("text, secret", [
    ("my password: hunter2!Blue#77", "hunter2!Blue#77"), ("Password: BlueHorse!Staple and more", "BlueHorse!Staple"),
    ("api_key=sk-Ab3dE6gH9jK2mN5pQ8rS.", "sk-Ab3dE6gH9jK2mN5pQ8rS"), ('token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" and', "04dbebab91ab85687d33eeaaf9ac699e1188f962")])
def test_secrets_after_their_name(text, secret, tagger):
    assert found(text, tagger) == [("secret", secret)]


@pytest.mark.parametrize("text", [
    "we fixed it in commit 3f2a9c81d4e5b6f7a8091a2b3c4d5e6f70812345 last week", "the hash 9e107d9d372bb6826bd81d3542a419d6 is fine",
    "password: required for all users", "the key: answer every question", "ratio = total / count", "note: 3 of 4 things!!! cost$$$ more###", "", ":", "="])
def test_hashes_and_plain_words_are_no_secrets(text, tagger):
    assert found(text, tagger) == []


def test_secrets_between_other_words(tagger):
    rng = random.Random(5)

    def words(count):
        return " ".join(labelled_spans._word(rng) for _ in range(count))

    texts, secrets = [], []
    for _ in range(150):
        before, secret, after = labelled_spans._example("secret", rng)
        texts.append(f"{words(12)} {before}{secret}{after} {words(12)}")
        secrets.append(secret.rstrip("?"))
    results = personal_data.find_spans(texts, tagger)
    assert sum(any(text[a:b] == secret for _, a, b in spans) for text, secret, (_, spans) in zip(texts, secrets, results)) >= 135


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def keeps(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def test_pattern_columns_equal_plain_searches(spark, tagger):
    rng = random.Random(2)
    pieces = ["@", ".", "+", "-", " ", "(", ")", "a", "é", "_", "😀", "\n", "a.b@c-d.org", "10.0.0.255", "1.2.3.256", "4111 1111 1111 1111", "+49 (30) 1234-567", "0", "7", "25"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 40))) for _ in range(800)] + [None, ""]
    rows = {r.doc_id: r for r in personal_data.personal_spans(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tagger).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        base = [(m.start(), order, kind, m.end()) for order, (kind, pattern) in enumerate(PATTERNS.items())
                for m in re.finditer(pattern, text or "") if keeps(kind, m[0])]
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(base)]
        row = rows[i]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(b[2] == kind for b in base) for kind in PATTERNS), text
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest(), text
        assert set(listed) <= set(row.spans.split(",")) | ({""} if not listed else set())


def test_repeated_rows_and_no_rows(spark, tagger):
    docs = spark.createDataFrame([(1, "a@b.org", "x"), (1, "a@b.org", "x"), (None, "a@b.org", None)], "doc_id long, text string, spans string")
    assert sorted(map(str, (r.doc_id for r in personal_data.personal_spans(docs, tagger).collect()))) == ["1", "1", "None"]
    assert personal_data.personal_spans(docs.limit(0), tagger).collect() == []
    masked = docs.select(personal_data.without_personal_data("text", tagger).alias("text")).collect()
    assert [r.text for r in masked] == ["<EMAIL>"] * 3

"""Made-up lines with marked personal data to train the tagger on.

Nobody's data is in here: every address, number and password is put together
from random characters.
"""

from __future__ import annotations

import random
import string

KINDS = ("email", "ip", "card", "phone", "secret")
SYLLABLES = "an be cha de en fi ga ho in jo ka lo ma ne or pa que ra so ti un ve wo xi yo zu ü é ñ ó ä ß ç".split()
KEYS = ("password", "passwd", "pwd", "token", "secret", "api_key", "key", "access_token")
HASHES = ("commit ", "sha256:", "md5 ", "hash=", "rev ", "checksum: ", "build ", "id=", "")
MARKS = "!#$%&*+-_?~^"
HEX = "0123456789abcdef"


def _word(rng: random.Random) -> str:
    return "".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4)))


def _digits(rng: random.Random, low: int, high: int | None = None) -> str:
    return "".join(rng.choice(string.digits) for _ in range(rng.randint(low, high or low)))


def _example(kind: str, rng: random.Random) -> tuple[str, str, str]:
    """What stands before the span, the span, and what stands after it."""
    if kind == "email":
        at = rng.choice(("@", "@", "@", " @ ", "(at)", " [at] "))
        return "", f"{_word(rng)}{rng.choice(('.', '_', ''))}{_digits(rng, 0, 3)}{at}{_word(rng)}.{rng.choice(('com', 'org', 'net', 'example'))}", ""
    if kind == "ip":
        return "", ".".join(str(rng.randint(0, 255)) for _ in range(4)), ""
    if kind == "card":
        gap = rng.choice(("", "", " ", "-"))
        return "", gap.join(_digits(rng, 4) for _ in range(4)), ""
    if kind == "phone":
        area, a, b = _digits(rng, 3), _digits(rng, 3), _digits(rng, 4)
        return "", rng.choice((f"+{_digits(rng, 1, 2)} ({area}) {a}-{b}", f"({area}) {a}-{b}", f"{area}-{a}-{b}", f"+{_digits(rng, 1, 2)} {area} {a} {b}")), ""
    quote = rng.choice(("", '"', "'"))
    key = rng.choice((str.lower, str.lower, str.capitalize, str.upper))(rng.choice(KEYS))
    return key + rng.choice(("=", " = ", ": ", ":")) + quote, _secret(rng), quote


def _random_text(rng: random.Random, letters: str, low: int, high: int) -> str:
    return "".join(rng.choice(letters) for _ in range(rng.randint(low, high)))


def _secret(rng: random.Random) -> str:
    """A key of random characters, or a password of words, marks and perhaps digits."""
    if rng.random() < 0.5:
        return _random_text(rng, rng.choice((HEX, HEX.upper(), string.ascii_letters + string.digits)), 12, 44)
    if rng.random() < 0.3:
        return _random_text(rng, string.ascii_letters + string.digits + MARKS, 8, 24)
    parts = [rng.choice((str.lower, str.capitalize))(_word(rng)) for _ in range(rng.randint(2, 3))]
    return "".join(part + rng.choice((rng.choice(MARKS), _digits(rng, 1, 3), rng.choice(MARKS) + _digits(rng, 1, 3))) for part in parts)


def _hash(rng: random.Random) -> str:
    """The random characters of a version or a checksum, which protect nothing."""
    return _random_text(rng, rng.choice((HEX, HEX, string.ascii_letters + string.digits)), 7, 64)


def _plain(rng: random.Random) -> str:
    """Numbers that are nobody's, and words that only look like a secret's name."""
    return rng.choice((str(rng.randint(1900, 2030)), _digits(rng, 1, 6), f"{_digits(rng, 1, 3)}.{_digits(rng, 1, 2)}", f"{_digits(rng, 1, 2)}:{_digits(rng, 2)}",
                       f"{_digits(rng, 4)}-{_digits(rng, 2)}-{_digits(rng, 2)}", f"{_digits(rng, 1, 3)},{_digits(rng, 3)}", f"{_digits(rng, 1, 2)}%",
                       f"{_word(rng)}{_digits(rng, 1, 3)}", rng.choice(HASHES) + _hash(rng), rng.choice(HASHES) + _hash(rng),
                       f"{rng.choice(KEYS)} {_word(rng)}", f"{_word(rng)}{rng.choice((': ', '=', ' = '))}{_word(rng)}", f"v{_digits(rng, 1)}.{_digits(rng, 1)}.{_digits(rng, 1)}"))


def labelled_lines(count: int, length: int, seed: int = 11) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Lines of ``length`` characters with the spans (kind, start, end) in them; a span may be cut at the line's end."""
    rng, lines = random.Random(seed), []
    for _ in range(count):
        # A line can begin within random characters.  Without their name in sight they count as nothing.
        text, spans = _hash(rng) if rng.random() < 0.2 else _word(rng)[rng.randint(0, 2):], []
        littered, shouted = rng.random() < 0.25, rng.random() < 0.1
        while len(text) < length:
            text += rng.choice((" ", " ", " ", ", ", ". ", "\n"))
            chance = rng.random()
            if chance < 0.35:
                kind = rng.choice(KINDS)
                before, span, after = _example(kind, rng)
                text += before
                spans.append((kind, len(text), min(length, len(text) + len(span))))
                text += span + after
            else:
                word = _plain(rng) if chance < 0.5 else _word(rng)
                text += word.upper() if shouted else word
                if littered and rng.random() < 0.6:
                    text += rng.choice(MARKS + "@") * rng.randint(1, 3)
        lines.append((text[:length], [s for s in spans if s[1] < length]))
    return lines

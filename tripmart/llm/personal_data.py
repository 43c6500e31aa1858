"""Personal data in texts: fixed patterns, and a learned model for other ways of writing them.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers in their usual form. A semi-Markov conditional random field then
looks at whole spans of up to nine words around digits and at-signs, and
adds spans that the patterns miss, such as phone numbers without a country
code or addresses spelled with "at" and "dot".
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripmart.llm import text as tx
from tripmart.llm.semi_markov import SemiMarkovField, decode, train

KINDS = ("email", "ip", "card", "phone")
#: Words in the longest entity, such as a name and a domain of three parts each, spelled out.
_LONGEST = 9
#: Digits in the longest number that is one entity.
_MOST_DIGITS = 19
#: Longer runs of candidate words are decoded in windows, each with so many words around it that don't count.
_WINDOW, _MARGIN = 1000, 50
_FEATURES = 256
_PER_SPAN = 15

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Words around which the model looks for spans.
_HINT = re.compile(r"[0-9@]|[\[(]at[\])]|^\W?dot\W?$", re.IGNORECASE)
_SPELLED = re.compile(r"[\[( ]dot[\]) ]|[\[(]at[\])]", re.IGNORECASE)
_AT = re.compile(r" ?[\[(]at[\])] ?| at | ?@ ?")
_DOT = re.compile(r" ?[\[(]dot[\])] ?| dot ")
_NAME = re.compile(r"[\w+-]+")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # From each at-sign back to the start of the name: one pass over the text, however long its words are.
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all pattern matches in code points, by start and then by kind."""
    found = [(start, end, 0) for start, end in _emails(text)]
    found += [(m.start(), m.end(), 1) for m in _IP.finditer(text) if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), m.end(), 2))
    found += [(m.start(), m.end(), 3) for m in _PHONE.finditer(text) if 10 <= len(_DIGITS.findall(m[0])) <= 15]
    return [(start, end, KINDS[kind]) for start, end, kind in sorted(found, key=lambda span: (span[0], span[2]))]


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """A span without the punctuation around it."""
    while start < end and text[start] in "\"'<[{,;:*#$%&!|=":
        start += 1
    while end > start and text[end - 1] in "\"'>]},;:.*#$%&!?|=":
        end -= 1
    return start, end


def _is_address(span: str) -> bool:
    """Whether a span in small letters is an e-mail address, its signs perhaps written as words."""
    name, at, domain = _DOT.sub(".", _AT.sub("@", span)).partition("@")
    return at != "" and "." in domain and all(_NAME.fullmatch(part) for part in (*name.split("."), *domain.split(".")))


def _span_features(span: str, words: int) -> list[int]:
    """What a whole span looks like, as numbers below ``_FEATURES``; each group of numbers is one question."""
    digits = re.sub(r"[^0-9]", "", span)
    letters = sum(c.isalpha() for c in span)
    groups = [len(g) for g in re.findall(r"[0-9]+", span)]
    dots, low = span.count("."), span.lower()
    octets = len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in re.findall(r"[0-9]+", span))
    spelled = _is_address(low)
    if words > 1 and not spelled and (letters or len(digits) > _MOST_DIGITS):
        return [-1]  # only a spelled address mixes several words with letters
    number = not letters and re.fullmatch(r"[+(]?[0-9][0-9 ().\-]*", span) is not None
    return [
        1,
        3 + min(len(digits), 20),
        24 + min(letters, 4),
        30 + min(words, 6),
        37 + min(dots, 5),
        43 + ("@" in span),
        45 + octets + 2 * (octets and not letters),
        49 + spelled,
        51 + (13 <= len(digits) <= 19 and number and passes_luhn(digits)),
        53 + span.startswith(("+", "(", "00")),
        55 + min(len(groups), 6) + 7 * number,
        70 + min(max(groups, default=0), 12) + 13 * number,
        96 + min(len(digits), 20) * 6 + min(len(groups), 5) if number else 0,
        222 + min(min(groups, default=0), 5) + 6 * number,
        235 + (letters > 0) + 2 * (len(digits) > 8),
    ]


def _sequence_features(text: str, words: list[tuple[int, int]], size: int) -> np.ndarray:
    """Features of every segment of a run of words, padded to ``size`` words."""
    out = np.zeros((size, _LONGEST, _PER_SPAN), dtype=np.int16)
    out[:, 1:, 0] = -1
    hints = [bool(_HINT.search(text[a:b])) for a, b in words]
    digits = tx.sums_before(np.array([len(_DIGITS.findall(text[a:b])) for a, b in words])).tolist()
    for first in range(len(words)):
        for count in range(1, min(_LONGEST, len(words) - first) + 1):
            if count > 1 and digits[first + count] - digits[first] > 2 * _MOST_DIGITS:
                break
            if count == 1 or any(hints[first : first + count]):
                start, end = _trimmed(text, words[first][0], words[first + count - 1][1])
                found = _span_features(text[start:end], count)
                out[first, count - 1, : len(found)] = found
    return out


def _examples(count: int, seed: int = 11) -> Iterator[tuple[list[tuple[str, int]], ...]]:
    """Made-up lines to learn from, as lists of (words, kind) with kind 0 for plain words."""
    rng = random.Random(seed)
    number = lambda *sizes: ["".join(rng.choice("0123456789") for _ in range(size)) for size in sizes]
    name = lambda: "".join(rng.choice(("an", "el", "mor", "ti", "ka", "sen", "dor", "lu")) for _ in range(rng.randint(1, 4)))

    def card() -> str:
        body = "".join(number(15))
        return next(body + d for d in "0123456789" if passes_luhn(body + d))

    def wrong_card() -> str:
        right = card()
        return right[:-1] + str((int(right[-1]) + rng.randint(1, 9)) % 10)

    fours = lambda digits, gap: gap.join(digits[k : k + 4] for k in range(0, 16, 4))
    octets = lambda gap: gap.join(str(rng.randint(0, 255)) for _ in range(4))
    makers = [
        (1, lambda: f"{name()}.{name()}@{name()}.com"), (1, lambda: f"{name()} at {name()} dot org"), (1, lambda: f"{name()} [at] {name()} [dot] net"),
        (1, lambda: f"{name()}{number(2)[0]}@{name()}.{name()}.org"), (1, lambda: f"{name()}(at){name()}.com"), (1, lambda: f"{name()} @ {name()}.com"),
        (2, lambda: octets(".")), (2, lambda: octets("[.]")), (2, lambda: octets(" . ").replace(" ", "", 3)),
        (3, card), (3, lambda: fours(card(), " ")), (3, lambda: fours(card(), "-")), (3, lambda: fours(card(), ".")),
        (4, lambda: "+1 ({}) {}-{}".format(*number(3, 3, 4))), (4, lambda: "({}) {}-{}".format(*number(3, 3, 4))), (4, lambda: "-".join(number(3, 3, 4))),
        (1, lambda: f"{name()} dot {name()} at {name()} dot com"), (1, lambda: f"{name()} at {name()} dot {name()} dot org"),
        (4, lambda: "00 {} {} {} {} {} {}".format(*number(2, 1, 2, 2, 2, 2))), (4, lambda: "00 {} {} {} {}".format(*number(2, 3, 3, 4))),
        (4, lambda: ".".join(number(3, 3, 4))), (4, lambda: "+{} {} {}".format(*number(2, 3, 7))), (4, lambda: "00{} {} {}".format(*number(2, 3, 6))),
    ]
    plain = [
        lambda: number(4)[0], lambda: f"${number(3)[0]}.{number(2)[0]}", lambda: f"{rng.randint(1, 9)}.0", lambda: "20{}-{}-{}".format(*number(2, 2, 2)),
        lambda: "{}:{}".format(*number(2, 2)), wrong_card, lambda: fours(wrong_card(), " "), lambda: f"{rng.getrandbits(120):x}", lambda: number(rng.randint(1, 9))[0],
        lambda: " ".join(number(1, 2, 1, 3)), lambda: " ".join(number(*[rng.randint(1, 3)] * rng.randint(4, 9))), lambda: "{}.{}.{}".format(*number(1, 2, 1)), lambda: f"{name()}{number(2)[0]}", lambda: f"{name()} at {name()}",
        lambda: f"{name()} dot {name()}", lambda: f"{name()} at {name()}. {name()}", lambda: "{}/{}".format(*number(2, 4)), lambda: f"@{name()}", lambda: number(rng.randint(11, 20))[0], lambda: "{}-{}".format(*number(4, 4)),
    ]
    for _ in range(count):
        line = [(name(), 0) for _ in range(rng.randint(1, 4))]
        for _ in range(rng.randint(1, 2)):
            kind, make = rng.choice(makers) if rng.random() < 0.55 else (0, rng.choice(plain))
            line += [(make() + rng.choice(("", "", ",", ".")), kind), *((name(), 0) for _ in range(rng.randint(1, 3)))]
        yield line


@lru_cache(maxsize=1)
def learn_spans(count: int = 800) -> SemiMarkovField:
    """The model, learned from made-up lines with known spans; the same on every call."""
    size, lines = 26, [line for line in _examples(count) if sum(len(part.split()) for part, _ in line) <= 26]
    features, gold = np.empty((len(lines), size, _LONGEST, _PER_SPAN), dtype=np.int16), np.zeros((len(lines), size, _LONGEST, len(KINDS) + 1))
    for row, line in enumerate(lines):
        at = 0
        for part, kind in line:
            words = len(part.split())
            if kind:
                gold[row, at, words - 1, kind] = 1
            else:
                gold[row, range(at, at + words), 0, 0] = 1
            at += words
        gold[row, at:, 0, 0] = 1
        text = " ".join(part for part, _ in line)
        features[row] = _sequence_features(text, [m.span() for m in _WORD.finditer(text)], size)
    return train(features, gold, _FEATURES)


def _runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of words around hints, each with as many plain words on both sides as a span can hold."""
    words = [m.span() for m in _WORD.finditer(text)]
    begin = end = None
    for k, (a, b) in enumerate(words):
        if _HINT.search(text[a:b]):
            if end is not None and k - _LONGEST > end:
                yield words[begin : end + 1]
                begin = None
            begin = max(0, k - _LONGEST + 1) if begin is None else begin
            end = min(len(words) - 1, k + _LONGEST - 1)
    if begin is not None:
        yield words[begin : end + 1]


def _windows(run: list[tuple[int, int]]) -> Iterator[tuple[list[tuple[int, int]], int, int]]:
    """A run in parts of bounded size: words, and the first and last place at which a span counts if it begins there."""
    for core in range(0, len(run), _WINDOW):
        start = max(0, core - _MARGIN)
        yield run[start : core + _WINDOW + _MARGIN], core - start, core - start + _WINDOW


def learned_spans(texts: list[str], field: SemiMarkovField) -> dict[int, list[tuple[int, int, str]]]:
    """Spans that the model finds, by text number."""
    hinted = (k for k, text in enumerate(texts) if _DIGITS.search(text) or "@" in text or _SPELLED.search(text))
    runs = [(k, *window) for k in hinted for run in _runs(texts[k]) for window in _windows(run)]
    runs.sort(key=lambda run: len(run[1]))
    found: dict[int, list[tuple[int, int, str]]] = {}
    low = 0
    while low < len(runs):
        # Batches of runs of like length, of bounded size when padded.
        high = low + 1
        while high < len(runs) and len(runs[high][1]) <= 1.3 * len(runs[low][1]) + 4 and (high - low) * len(runs[high][1]) < 8_000:
            high += 1
        size = len(runs[high - 1][1])
        features = np.stack([_sequence_features(texts[k], words, size) for k, words, *_ in runs[low:high]])
        for row, first, count, kind in decode(field, features):
            k, words, core, after = runs[low + row]
            if core <= first < after and first + count <= len(words):
                found.setdefault(k, []).append((*_trimmed(texts[k], words[first][0], words[first + count - 1][1]), KINDS[kind - 1]))
        low = high
    return found


def _all_spans(base: list[tuple[int, int, str]], more: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """``base`` and those of ``more`` that overlap none of it."""
    starts, added = [start for start, *_ in base], []
    furthest = [0, *accumulate((end for _, end, _ in base), max)]
    for span in more:
        if furthest[bisect_left(starts, span[1])] <= span[0]:
            added.append(span)
    return sorted([*base, *added], key=lambda span: (span[0], KINDS.index(span[2])))


SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("kind", T.StringType())])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text of ``docs`` (doc_id, text): doc_id, base, spans.

    Both are lists of (start, end, kind) in code points, end exclusive,
    ordered by start and kind. ``base`` has the pattern matches, ``spans``
    also what the model adds where no pattern matches. A null or empty text
    has none. One row per input row, in place; further columns are ignored.
    """
    field = docs.sparkSession.sparkContext.broadcast(learn_spans())
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    pack = lambda spans: [dict(zip(("start", "end", "kind"), span)) for span in spans]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.sliced(batches):
            texts = [text or "" for text in part.column("text").to_pylist()]
            base = [pattern_spans(text) for text in texts]
            more = learned_spans(texts, field.value)
            spans = [_all_spans(found, more.get(k, [])) for k, found in enumerate(base)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(map(pack, base), kind), pa.array(map(pack, spans), kind)], ["doc_id", "base", "spans"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("base", T.ArrayType(SPAN)), T.StructField("spans", T.ArrayType(SPAN))])
    return docs.select("doc_id", "text").mapInArrow(find, schema)

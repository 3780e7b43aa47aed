"""Personal data: exact patterns, and a semi-Markov conditional random field for what they miss.

The field scores whole spans, not single words: a span's features see its
digits, groups, check sum and surroundings together. A dynamic programme over
spans of bounded length picks boundaries and kinds jointly. The model is
trained on lines made up from rules, so no real personal data is needed.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")
MAX_UNITS, MAX_CHARS = 16, 80

Span = tuple[int, int, str]

_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _octets(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in text.split("."))


def _emails(text: str) -> Iterator[Span]:
    """Addresses found from their @ backwards, so that long runs without one cost nothing."""
    done = 0
    for m in _AT_DOMAIN.finditer(text):
        start, width = m.start(), 64
        while start > done:  # look further back while all of the part is address
            part = text[max(done, m.start() - width):m.start()][::-1]
            start = m.start() - _LOCAL_END.match(part).end()
            if m.start() - start < len(part) or len(part) < width:
                break
            width *= 4
        if start < m.start():
            yield start, m.end(), "email"
            done = m.end()


def base_spans(text: str) -> list[Span]:
    """Spans (start, end, kind) that the exact patterns find, by start and then kind.

    Each kind is matched from left to right without overlaps. A match that then
    fails its test (parts of an address over 255, digits, check sum) is dropped.
    """
    found = list(_emails(text))
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if _octets(m.group())]
    for pattern, kind, least, most in ((_CARD, "card", 12, 19), (_PHONE, "phone", 9, 15)):
        for m in pattern.finditer(text):
            digits = _NOT_DIGIT.sub("", m.group())
            if least <= len(digits) <= most and (kind != "card" or luhn(digits)):
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


_UNIT = re.compile(r"[^\W_]+|[^\w\s]|_")
_SHAPES = tuple(map(re.compile, (
    r"[\w.%+-]+@[\w-]+(\.[\w-]+)+", r"\d{1,3}(\.\d{1,3}){3}", r"\(?\d{3}\)?[ .-]{1,2}\d{3}[ .-]\d{4}",
    r"\+?[\d ().-]+", r"\d+", r"[0-9a-fA-F]{32,}", r"(?=.*\d)(?=.*[A-Za-z])[\w+/=-]{20,}", r"\d{4}([ -]?\d{4}){3}",
    r"\d{2,4}[-./]\d{1,2}[-./]\d{2,4}")))
_NAMED = re.compile(r"(?i)(?:token|secret|passw\w*|api.?key|\bkey)\W{0,6}$")
_CALLED = re.compile(r"(?i)\b(?:tel|phone|call|fax|mobile)\W{0,4}$")
_DIGIT_STEPS = (1, 7, 9, 10, 12, 16, 17, 20, 32)


def span_features(text: str, start: int, end: int) -> list[float]:
    """What the field sees of a whole span and of the text beside it."""
    span, before, after = text[start:end], text[max(0, start - 16):start], text[end:end + 2]
    digits = _NOT_DIGIT.sub("", span)
    steps = [float(a <= len(digits) < b) for a, b in zip(_DIGIT_STEPS, (*_DIGIT_STEPS[1:], 1 << 30))]
    cut = before[-1:].isalnum() or before[-1:] in ("+", "@", "_", "(") or (before[-1:] in (".", "-") and before[-2:-1].isalnum())
    return [1.0, *(float(bool(s.fullmatch(span))) for s in _SHAPES), *steps, float(span[0] == "+"),
            float(len(digits) >= 12 and luhn(digits)), float(any(c.isalpha() for c in span)), float(" " in span),
            float(bool(_NAMED.search(before))), float(bool(_CALLED.search(before))), float(cut),
            float(after[:1].isalnum() or (after[:1] in ("@", "-", ".", "_") and after[1:].isalnum()))]


def candidates(text: str, units: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Pairs of units (first, behind the last) that may bound an entity."""
    out = []
    for i, (start, _) in enumerate(units):
        if text[start].isalnum() or text[start] in "+(":
            for j in range(i, min(i + MAX_UNITS, len(units))):
                end = units[j][1]
                if end - start > MAX_CHARS or "\n" in text[start:end]:
                    break
                if text[end - 1].isalnum() and end - start >= 7 and re.search(r"[0-9@]", text[start:end]):
                    out.append((i, j + 1))
    return out


def _units(text: str, start: int, end: int) -> list[tuple[int, int]]:
    return [m.span() for m in _UNIT.finditer(text, start, end)]


def best_spans(text: str, units: list[tuple[int, int]], weights: np.ndarray) -> list[Span]:
    """The set of spans without overlaps that scores highest; a unit outside all spans scores 0."""
    pairs = candidates(text, units)
    if not pairs:
        return []
    scores = np.array([span_features(text, units[i][0], units[j - 1][1]) for i, j in pairs]) @ weights
    ending: dict[int, list[tuple[int, float, int]]] = {}
    for (i, j), kind, top in zip(pairs, scores.argmax(1), scores.max(1)):
        if top > 0:
            ending.setdefault(j, []).append((i, float(top), int(kind)))
    best, back = [0.0] * (len(units) + 1), [None] * (len(units) + 1)
    for j in range(1, len(units) + 1):
        best[j] = best[j - 1]
        for i, score, kind in ending.get(j, ()):
            if best[i] + score > best[j]:
                best[j], back[j] = best[i] + score, (i, kind)
    spans, j = [], len(units)
    while j:
        if back[j] is None:
            j -= 1
        else:
            i, kind = back[j]
            spans.append((units[i][0], units[j - 1][1], KINDS[kind]))
            j = i
    return spans[::-1]


def made_up_lines(n: int = 900, seed: int = 3) -> list[tuple[str, list[Span]]]:
    """Lines with invented personal data and their spans, among other numbers that are none."""
    rng = random.Random(seed)
    digits = lambda k: "".join(rng.choices("0123456789", k=k))
    word = lambda: "".join(rng.choices("aeinorst", k=rng.randint(2, 8)))

    def card() -> str:
        body = digits(15)
        number = next(body + c for c in "0123456789" if luhn(body + c))
        return rng.choice(("", " ", "-")).join(number[k:k + 4] for k in (0, 4, 8, 12))

    area = lambda: rng.choice(("({}) {}-{}", "{}-{}-{}", "{}.{}.{}")).format(digits(3), digits(3), digits(4))
    make = {
        "email": lambda: f"{word()}{rng.choice('._-')}{digits(2)}@{word()}.{rng.choice(('com', 'org', 'example.net'))}",
        "ip": lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)), "card": card,
        "phone": lambda: rng.choice(("", "+1 ", "+44 ")) + area(),
        "secret": lambda: "".join(rng.choices("0123456789abcdef", k=rng.choice((32, 40, 64)))),
    }
    other = (lambda: digits(rng.randint(1, 11)), lambda: f"{digits(4)}-{digits(2)}-{digits(2)}", lambda: f"{digits(1)}.{digits(2)}.{digits(1)}",
             lambda: f"{digits(2)}:{digits(2)}", lambda: f"${digits(3)}.{digits(2)}", lambda: f"{digits(3)} {digits(3)} {digits(3)}",
             lambda: next(d for d in iter(lambda: digits(16), None) if not luhn(d)), lambda: f"{word()}{digits(3)}", lambda: f"{digits(3)}, {digits(4)}")
    lines = []
    for _ in range(n):
        text, spans = word() + " ", []
        for _ in range(rng.randint(1, 2)):
            kind = rng.choice((*KINDS, None, None, None))
            if kind == "secret":
                text += rng.choice(('token = "', "api_key: ", "secret="))
            elif kind == "phone":
                text += rng.choice(("", "", "tel. ", "call "))
            value = make[kind]() if kind else rng.choice(other)()
            if kind:
                spans.append((len(text), len(text) + len(value), kind))
            text += value + rng.choice((" ", ", ", '" ', ". ")) + word() + " "
        lines.append((text, spans))
    return lines


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


def train(lines: list[tuple[str, list[Span]]], steps: int = 150, rate: float = 0.15, decay: float = 2e-3) -> np.ndarray:
    """Weights (features x kinds) that maximise the likelihood of the lines' segmentations.

    All lines advance together: forward and backward sums over spans ending or
    starting at each unit give every span's probability.
    """
    rows, where, truth = [], [], []
    for n, (text, spans) in enumerate(lines):
        units = _units(text, 0, len(text))
        for i, j in candidates(text, units):
            start, end = units[i][0], units[j - 1][1]
            rows.append(span_features(text, start, end))
            where.append((n, i, j))
            truth.append([float((start, end, k) in spans) for k in KINDS])
    x, y, (line, first, last) = np.array(rows), np.array(truth), np.array(where).T
    length = last.max() + 1
    weights = np.zeros((x.shape[1], len(KINDS)))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        scores = x @ weights
        whole = np.full((len(lines), length + 1, MAX_UNITS + 1), -1e9)
        whole[line, first, last - first] = _log_sum(scores, 1)
        ahead, behind = np.zeros((len(lines), length + 1)), np.zeros((len(lines), length + 1))
        for j in range(1, length + 1):
            spans = [ahead[:, j - k] + whole[:, j - k, k] for k in range(1, min(j, MAX_UNITS) + 1)]
            ahead[:, j] = _log_sum(np.stack([ahead[:, j - 1], *spans]), 0)
        for i in range(length - 1, -1, -1):
            spans = [behind[:, i + k] + whole[:, i, k] for k in range(1, min(length - i, MAX_UNITS) + 1)]
            behind[:, i] = _log_sum(np.stack([behind[:, i + 1], *spans]), 0)
        expected = np.exp(scores + (ahead[line, first] + behind[line, last] - behind[line, 0])[:, None])
        grad = x.T @ (y - expected) / len(lines) - decay * weights
        mean += 0.1 * (grad - mean)
        square += 0.01 * (grad * grad - square)
        weights += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights


_TRIGGER = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")


def find_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """Base spans, and all spans: the base ones with those of the field that overlap none of them.

    The field runs on stretches of words with digits or an @, and three words
    to either side at most; elsewhere no span is a candidate.
    """
    base, stretches = base_spans(text), []
    for m in _TRIGGER.finditer(text):
        if stretches and m.start() - stretches[-1][1] <= 2:
            stretches[-1][1] = m.end()
        else:
            stretches.append([*m.span()])
    more = [s for a, b in stretches for s in best_spans(text, _units(text, a, b), weights)]
    taken, k = [], 0
    ordered = sorted(base)
    for s in more:
        while k < len(ordered) and ordered[k][1] <= s[0] and ordered[k][0] < s[0]:
            k += 1
        if not any(b[0] < s[1] and s[0] < b[1] for b in ordered[max(0, k - 4):k + 4]):
            taken.append(s)
    return base, sorted(base + taken, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span, or chain of overlapping spans, replaced by its first kind in brackets."""
    out, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def detect(docs: DataFrame, weights: np.ndarray | None = None, id_col: str = "doc_id") -> DataFrame:
    """Spans of every whole text: (id, base, spans). A null text counts as empty.

    Both list kind:start:end, in code points with the end exclusive, joined by commas.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(made_up_lines()) if weights is None else weights)
    joined = lambda spans: ",".join(f"{k}:{a}:{b}" for a, b, k in spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(t.as_py() or "", shared.value) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([joined(x[k]) for x in found], pa.string()) for k in (0, 1))],
                [id_col, "base", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, "text").mapInArrow(run, f"`{id_col}` {kind}, base string, spans string")


def mask(docs: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` masked and ``n_chars``, if there, set anew. A null text stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(train(made_up_lines()) if weights is None else weights)
    text_at, chars_at = (docs.columns.index(c) if c in docs.columns else None for c in ("text", "n_chars"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column(text_at)]
            texts = [t and masked(t, find_spans(t, shared.value)[1]) for t in texts]
            columns = batch.columns
            columns[text_at] = pa.array(texts, pa.string())
            if chars_at is not None:
                columns[chars_at] = pa.array([None if t is None else len(t) for t in texts], columns[chars_at].type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)

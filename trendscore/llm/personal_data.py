"""Personal data in texts: e-mail addresses, network addresses, card and phone numbers.

Written rules find the plain cases exactly.  A character tagger, trained on labelled spans,
adds what the rules miss, such as a card number that stands right behind another number and
is therefore read as one with it.

The tagger reads windows of ``WINDOW`` characters that overlap by half.  All four kinds hold a
digit or an ``@``, so windows without either are left out.  Windows are decoded one by one and
then reconciled over the whole text: of all spans they propose, those that do not overlap and
were seen best by most windows are kept.  A proposed span must still look like its kind.
"""

from __future__ import annotations

import bisect
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscore.llm.char_tagger import Tagger
from trendscore.llm.samples import hashed_sample
from trendscore.llm.stored import stored
from trendscore.llm.tables import DOCUMENTS
from trendscore.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
WINDOW = 64
STRIDE = WINDOW // 2

# Bounds of what the tagger is trained on, and its training steps.
TRAINING_DOCUMENTS = 4000
TRAINING_WINDOWS = 6000
TRAINING_STEPS = 500

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_domain = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
# A match can begin only where a run of digits does, which keeps long runs linear.
_ips = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}").finditer
_cards = re.compile(r"[0-9](?:[ -]?[0-9])+").finditer
_phones = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer
_signs = re.compile("[0-9@]").search
_sign_runs = re.compile("[0-9@]+").finditer
_shapes = {
    "email": re.compile(r"[^\s@]+@[^\s@]+\.[^\s@]+").fullmatch,
    "ip": re.compile(r"[0-9]+(?:\.[0-9]+){3}").fullmatch,
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+").fullmatch,
    "phone": re.compile(r"\+?[0-9(][ ().0-9-]+[0-9]").fullmatch,
}

# What the tagger sees: digits alike, letters by case, and these signs as they are.
SIGNS = " \n@.-+()_%,:;/\"'=#"
LOWER, UPPER, DIGIT, LETTER, OTHER = range(len(SIGNS) + 1, len(SIGNS) + 6)
_codes = np.full(128, OTHER, np.uint8)
_codes[[ord(c) for c in SIGNS]] = np.arange(1, len(SIGNS) + 1)
_codes[97:123], _codes[65:91], _codes[48:58] = LOWER, UPPER, DIGIT
TAGS = 1 + 2 * len(KINDS)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    learned: bool = False


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    """Whether the numbers in a span allow its kind."""
    if kind == "ip":
        parts = [part.lstrip("0") for part in text.split(".")]
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)
    if kind == "card":
        digits = text.replace(" ", "").replace("-", "")
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 10 <= sum("0" <= c <= "9" for c in text) <= 15
    return True


def _digit(text: str, place: int) -> bool:
    return 0 <= place < len(text) and "0" <= text[place] <= "9"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their ``@``."""
    free, at = 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(LOCAL_PART))
        domain = _domain(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _matches(text: str) -> Iterator[Span]:
    """All matches of the patterns, valid or not."""
    if "@" in text:
        yield from (Span("email", *place) for place in _emails(text))
    for kind, matches in (("ip", _ips), ("card", _cards), ("phone", _phones)):
        yield from (Span(kind, *m.span()) for m in matches(text))


def _in_order(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def written_rules(text: str) -> list[Span]:
    """The spans that the patterns find and the number checks allow."""
    return _in_order(s for s in _matches(text) if is_valid(s.kind, text[s.start : s.end]))


def char_codes(text: str) -> np.ndarray:
    """The tagger's code of every character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, _codes[np.minimum(points, 127)], LETTER).astype(np.uint8)


def _windows(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a digit or ``@``."""
    places: set[int] = set()
    for run in _sign_runs(text):
        places.update(range(max(0, run.start() // STRIDE - 1), (run.end() - 1) // STRIDE + 1))
    return [STRIDE * place for place in sorted(places)]


def _cut(codes: np.ndarray, starts: list[int]) -> np.ndarray:
    padded = np.append(codes, np.zeros(WINDOW, codes.dtype))
    return padded[np.array(starts, np.int64)[:, None] + np.arange(WINDOW)]


def _tagged(n: int, spans: list[Span]) -> np.ndarray:
    """Tags of ``n`` characters: per kind, one for the first of a span and one for the rest."""
    tags = np.zeros(n, np.uint8)
    for kind, start, end, _ in spans:
        tags[start:end] = 2 + 2 * KINDS.index(kind)
        tags[start] -= 1
    return tags


def _spans_in(tags: np.ndarray) -> Iterator[tuple[str, int, int]]:
    """Spans of one window's tags."""
    start = 0
    places = np.flatnonzero(tags)
    for i, place in enumerate(places):
        tag = int(tags[place])
        if i == 0 or places[i - 1] != place - 1 or tag % 2 or (tag + 1) // 2 != (int(tags[place - 1]) + 1) // 2:
            start = int(place)
        if i + 1 == len(places) or places[i + 1] != place + 1 or tags[place + 1] % 2 or tags[place + 1] != tag + tag % 2:
            yield KINDS[(tag - 1) // 2], start, int(place) + 1


def reconcile(text: str, starts: list[int], tags: np.ndarray, known: list[Span]) -> list[Span]:
    """One set of spans for a text from the tags of its windows.

    A proposed span counts by how far it stands from the edges of the windows that see it.
    The spans kept have the greatest total and overlap neither each other nor known ones.
    """
    votes: dict[tuple[int, int, str], int] = defaultdict(int)
    for first, row in zip(starts, tags):
        for kind, start, end in _spans_in(row):
            votes[first + end, first + start, kind] += 1 + min(start, WINDOW - end)
    taken = sorted((s.start, s.end) for s in known)
    options = []
    for (end, start, kind), weight in sorted(votes.items()):
        near = bisect.bisect_left(taken, (end,))
        free = all(e <= start for _, e in taken[max(0, near - len(KINDS)) : near])
        value = text[start:end]
        whole = not (_digit(text, start - 1) and _digit(text, start) or _digit(text, end - 1) and _digit(text, end))
        if free and whole and end <= len(text) and _shapes[kind](value) and is_valid(kind, value):
            options.append((end, start, kind, weight))
    ends = [option[0] for option in options]
    best: list[tuple[int, int]] = [(0, -1)]  # total weight, and the last option taken
    for i, (_, start, _, weight) in enumerate(options):
        with_it = best[bisect.bisect_right(ends, start, 0, i)][0] + weight
        best.append((with_it, i) if with_it > best[-1][0] else best[-1])
    kept, last = [], best[-1][1]
    while last >= 0:
        end, start, kind, _ = options[last]
        kept.append(Span(kind, start, end, True))
        last = best[bisect.bisect_right(ends, start, 0, last)][1]
    return kept


def _training_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows and their tags.  Those with a match that a check refused are unclear and left out."""
    for batch in batches:
        rows = []
        for text in batch.column(0).to_pylist():
            codes, spans = char_codes(text), list(_matches(text))
            valid = [s for s in spans if is_valid(s.kind, text[s.start : s.end])]
            # A phone number holds what looks like others; the longest span counts.
            valid.sort(key=lambda s: s.end - s.start)
            tags, refused = _tagged(len(codes), valid), np.zeros(len(codes), np.uint8)
            for kind, start, end, _ in set(spans) - set(valid):
                refused[start:end] = kind == "card" and end - start >= 14
            refused &= tags == 0
            starts = _windows(text)
            if starts:
                clear = ~_cut(refused, starts).any(axis=1)
                rows += [(c.tobytes(), t.tobytes()) for c, t in zip(_cut(codes, starts)[clear], _cut(tags, starts)[clear])]
        yield pa.record_batch([pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1)], ["codes", "tags"])


def _neighbours(codes: np.ndarray, tags: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Windows in which one span or number stands right before another span."""
    begins = [(row, place) for row, place in zip(*np.nonzero(tags % 2 == 1))]
    following = np.append(codes[:, 1:], np.zeros((len(codes), 1), codes.dtype), axis=1)
    inside = np.append(tags[:, 1:], np.zeros((len(codes), 1), tags.dtype), axis=1)
    ends = [(row, place) for row, place in zip(*np.nonzero((codes == DIGIT) & (following != DIGIT) & ((inside == 0) | (inside % 2 == 1))))]
    new = np.zeros((2, len(begins) if ends else 0, WINDOW), np.uint8)
    for i in range(new.shape[1]):
        (left, end), (right, start) = ends[rng.integers(len(ends))], begins[i]
        n = int(min(end + 1, WINDOW // 2, rng.integers(1, WINDOW // 2)))
        while n < end + 1 and tags[left, end + 1 - n] and tags[left, end + 1 - n] % 2 == 0 and n < WINDOW // 2:
            n += 1  # begin no window inside a span if there is room for all of it
        for target, source in zip(new, (codes, tags)):
            rest = source[right, start:][: WINDOW - n - 1]
            target[i, :n] = source[left, end + 1 - n : end + 1]
            target[i, n + 1 : n + 1 + len(rest)] = rest
        new[0, i, n] = SIGNS.index(" ") + 1
    return new[0], new[1]


def learn(docs: DataFrame, text: str = "text") -> Tagger | None:
    """A tagger for personal data, from the spans that the written rules label in ``docs``.

    It is fitted to at most about ``TRAINING_WINDOWS`` windows of ``TRAINING_DOCUMENTS``
    documents.  None if no document holds a labelled span.
    """
    signed = docs.select(F.col(text).alias("text")).where(F.col(text).rlike("[0-9@]"))
    chosen = hashed_sample(signed, "text", TRAINING_DOCUMENTS)
    windows = stored(chosen.mapInArrow(_training_windows, "codes binary, tags binary"))
    rows = sorted((bytes(r.codes), bytes(r.tags)) for r in hashed_sample(windows, "codes", TRAINING_WINDOWS).collect())
    codes, tags = (np.frombuffer(b"".join(r[i] for r in rows), np.uint8).reshape(-1, WINDOW) for i in (0, 1))
    if not tags.any():
        return None
    more = _neighbours(codes, tags, np.random.default_rng(5))
    tagger = Tagger(int(OTHER) + 1, TAGS)
    tagger.fit(np.concatenate([codes, more[0]]), np.concatenate([tags, more[1]]), TRAINING_STEPS)
    return tagger


def find_in_texts(texts: list[str | None], tagger: Tagger | None) -> list[list[Span]]:
    """The spans of each text, those of the written rules and the learned ones."""
    found = [written_rules(text) if text and _signs(text) else [] for text in texts]
    if tagger is None:
        return found
    places = [_windows(text) if text else [] for text in texts]
    rows = [_cut(char_codes(text), starts) for text, starts in zip(texts, places) if starts]
    if not rows:
        return found
    # The same window often comes again, as in copied texts.
    distinct, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
    tags = tagger.decode(distinct)[which.ravel()]
    first = 0
    for i, (text, starts) in enumerate(zip(texts, places)):
        if starts:
            own = tags[first : first + len(starts)]
            first += len(starts)
            if own.any():
                found[i] = _in_order(found[i] + reconcile(text, starts, own, found[i]))
    return found


def find_personal_data(docs: DataFrame, tagger: Tagger | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, spans) for every row: kind, start and end in characters, and whether it was learned.

    Spans are ordered by start, then kind.  Null and empty texts have none.  Repeated rows are
    reported each time; other columns of ``docs`` play no part.
    """
    field = docs.select(key).schema[0]
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("learned", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[s._asdict() for s in own] for own in find_in_texts(batch.column(1).to_pylist(), tagger)]
            yield pa.record_batch([batch.column(0), pa.array(spans, pa.list_(span))], [field.name, "spans"])

    schema = f"`{field.name}` {field.dataType.simpleString()}, spans array<struct<kind:string,start:long,end:long,learned:boolean>>"
    return docs.select(key, text).mapInArrow(find, schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s["end"])), ",")


def _number_of(kind: str, spans: Column) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many spans of each kind the written rules find, a digest of them, and
    all spans as ``kind:start:end``, learned ones included."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    found = find_personal_data(docs, learn(docs))
    ruled = F.filter("spans", lambda s: ~s.learned)
    counts = [_number_of(kind, ruled).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(ruled), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))

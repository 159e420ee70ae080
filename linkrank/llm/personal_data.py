"""Personal data in documents: fixed patterns, and a trained tagger for other spellings.

Patterns find e-mail and IP addresses, card and phone numbers in their usual form.
A character tagger learns from those finds, some of them respelled, and adds spans that
the patterns miss, such as phone numbers without a country code.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tagger import Tagger, char_codes

KINDS = ("email", "ip", "card", "phone")
#: They take time in proportion to the text: an address is only sought from the first of its
#: characters on, and a run of characters without an address behind it is passed over at once.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Every kind of span holds one of these characters, so windows without them need no tagger.
ANCHOR = re.compile(r"[0-9@]")
#: Windows of the tagger, and how far they move.  Where two overlap, the one with more context on both sides decides.
WINDOW, MOVE = 64, 32
#: Windows used for training, at most.
TRAIN_WINDOWS = 2500
#: Respelled copies of their spans that are added.
COPIES = 2400
Span = tuple[str, int, int]


def _passes(kind: str, text: str) -> bool:
    digits = re.sub(r"[^0-9]", "", text)
    if kind == "ip":
        parts = [p.lstrip("0") or "0" for p in text.split(".")]
        return all(len(p) < 4 and int(p) <= 255 for p in parts)
    if kind == "card" and len(digits) <= 19:
        twice = [2 * int(d) if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) and sum(d - 9 * (d > 9) for d in twice) % 10 == 0
    return kind == "email" and "@" in text or kind == "phone" and 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, by kind and then by start."""
    if not ANCHOR.search(text):
        return []
    kinds = [k for k in KINDS if k != "email" or "@" in text]
    return [(k, m.start(), m.end()) for k in kinds for m in PATTERNS[k].finditer(text) if _passes(k, m[0])]


def _window_starts(text: str) -> np.ndarray:
    """Starts of the windows that hold an anchor or lie next to one that does."""
    anchors = np.unique([m.start() // MOVE for m in ANCHOR.finditer(text)])
    near = np.unique(np.concatenate([anchors + i for i in (-2, -1, 0, 1)])) if len(anchors) else anchors
    return near[(near >= 0) & (near * MOVE < max(len(text), 1))].astype(int) * MOVE


def _window_tags(spans: list[Span], start: int) -> np.ndarray:
    """0 outside spans; for each kind one tag for the first character and one for the others."""
    tags = np.zeros(WINDOW, np.int64)
    for kind, a, b in spans:
        a, b = a - start, b - start
        tags[max(a, 0) : max(b, 0)] = 2 * KINDS.index(kind) + 2
        if 0 <= a < WINDOW:
            tags[a] -= 1
    return tags


def respelled(kind: str, text: str, rnd: random.Random) -> str:
    """Data of the same kind with other digits, in a form that people also write."""
    if kind == "ip":
        return ".".join(str(rnd.randrange(256)) for _ in range(4))
    text = re.sub("[0-9]", lambda _: str(rnd.randrange(10)), text)
    if kind == "phone":
        text = re.sub(r"^\+[0-9]{1,3}[ .-]?", "", text) if rnd.random() < 0.7 else text
        return text.replace(" ", rnd.choice(" .-")).replace("-", rnd.choice("-. "))
    if kind == "email":
        return text.replace("@", rnd.choice(["@", " @ ", "@ "]))
    digits, gap = re.sub("[^0-9]", "", text), rnd.choice(["", " ", "-", ".", "  "])
    return gap.join(digits[i : i + 4] for i in range(0, len(digits), 4))


def _copy(text: str, span: Span, plain: list[str], rnd: random.Random) -> tuple[str, list[Span]]:
    """A window with a respelled span, half of the time between the words of a window without any."""
    kind, a, b = span
    new, before, after = respelled(kind, text[a:b], rnd), text[:a], text[b:]
    if plain and rnd.random() < 0.5:
        host = rnd.choice(plain)
        cut = rnd.choice([0, *(m.end() for m in re.finditer(" ", host[: WINDOW - 8]))])
        before, after = host[:cut], " " + host[cut:]
    return before + new + after, [(kind, len(before), len(before) + len(new))]


def train_tagger(docs: DataFrame, windows: int = TRAIN_WINDOWS) -> Tagger | None:
    """Train on at most ``windows`` windows around digits and @ signs of the documents.

    They are taken in the order of a hash, half of them with a span and half without.
    Without any span there is nothing to learn.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                spans = sorted(pattern_spans(text), key=lambda s: s[1])
                for start in _window_starts(text).tolist():
                    inside = [(k, a - start, b - start) for k, a, b in spans if start <= a and b <= start + WINDOW]
                    cut = any(a < start + WINDOW and b > start for _, a, b in spans) and not inside
                    if not cut:
                        out.append((text[start : start + WINDOW], ",".join(f"{k}:{a}:{b}" for k, a, b in inside)))
            yield pd.DataFrame(out, columns=["text", "spans"])

    found = docs.where("text rlike '[0-9@]'").select("text").mapInPandas(find, "text string, spans string").distinct()
    order = [F.xxhash64("text"), "text", "spans"]
    with_span = found.where("spans <> ''").orderBy(*order).limit(windows // 2).collect()
    if not with_span:
        return None
    rows = with_span + found.where("spans = ''").orderBy(*order).limit(windows // 2).collect()
    rows = [(text, [(k, int(a), int(b)) for k, a, b in (s.split(":") for s in spans.split(",") if s)]) for text, spans in rows]
    return fit_tagger(rows)


def fit_tagger(windows: list[tuple[str, list[Span]]], copies: int = COPIES, steps: int = 150, batch: int = 128) -> Tagger:
    """Train on windows with their spans, and on respelled copies of those with a single span.

    Every kind gets an equal share of the copies, however rare it is.
    """
    rnd, rows = random.Random(1), list(windows)
    plain = [text for text, spans in windows if not spans]
    single = [[(text, spans[0]) for text, spans in windows if len(spans) == 1 and spans[0][0] == kind] for kind in KINDS]
    for own in filter(None, single):
        rows += [_copy(*own[i % len(own)], plain, rnd) for i in range(copies // len(KINDS))]
    codes = np.stack([char_codes(text[:WINDOW].ljust(WINDOW)) for text, _ in rows])
    tags = np.stack([_window_tags(spans, 0) for _, spans in rows])
    return Tagger(2 * len(KINDS) + 1).fit(codes, tags, epochs=max(1, steps * batch // len(rows)), batch=batch)


def tagged_spans(text: str, tagger: Tagger) -> list[Span]:
    """Spans that the tagger sees: its windows are decoded apart and joined into one run of tags."""
    starts = _window_starts(text)
    if not len(starts):
        return []
    tags, depth = np.zeros(len(text) + WINDOW, np.int64), np.full(len(text) + WINDOW, -1)
    place = np.arange(WINDOW)
    for part in (starts[i : i + 512] for i in range(0, len(starts), 512)):
        decoded = tagger.decode(np.stack([char_codes(text[s : s + WINDOW].ljust(WINDOW)) for s in part]))
        for start, own in zip(part, decoded):
            inner = np.minimum(place if start else WINDOW, WINDOW - 1 - place)
            at = slice(start, start + WINDOW)
            better = inner > depth[at]
            tags[at][better], depth[at][better] = own[better], inner[better]
    kind = (tags[: len(text)] + 1) // 2
    edges = np.flatnonzero(np.append(True, (kind[1:] != kind[:-1]) | (tags[1 : len(text)] % 2 == 1)))
    return [(KINDS[kind[a] - 1], int(a), int(b)) for a, b in zip(edges, np.append(edges[1:], len(text))) if kind[a]]


def all_spans(text: str, tagger: Tagger | None) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and those with the tagger's plausible additions, in the same order."""
    base = pattern_spans(text)
    added, taken = [], bytearray(len(text) if tagger else 0)
    for _, a, b in base if tagger else []:
        taken[a:b] = b"\1" * (b - a)
    for kind, a, b in tagged_spans(text, tagger) if tagger else []:
        while a < b and text[a] in " .,;:-":
            a += 1
        while a < b and text[b - 1] in " .,;:-(":
            b -= 1
        a, b = _whole_words(text, a, b)
        apart = 1 not in taken[a:b] and not text[max(a - 1, 0) : a].isalnum() and not text[b : b + 1].isalnum()
        if a < b and apart and _plausible(kind, text[a:b]):
            added.append((kind, a, b))
    return base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1]))


def _whole_words(text: str, a: int, b: int) -> tuple[int, int]:
    """The span with the rest of the words it cuts, as far as they fit into a window."""
    first, last = max(a - WINDOW, 0), min(b + WINDOW, len(text))
    while first < a < b and text[a].isalnum() and text[a - 1].isalnum():
        a -= 1
    while a < b < last and text[b - 1].isalnum() and text[b].isalnum():
        b += 1
    return a, b


def _plausible(kind: str, text: str) -> bool:
    """Whether a tagged span can be what its tag says, whatever its spelling."""
    shapes = {"email": r"[\w.%+-]+ ?@ ?[\w-]+(\.[\w-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}", "card": r"[0-9][0-9 .-]+", "phone": r"[+(0-9][0-9 ().-]+"}
    return bool(re.fullmatch(shapes[kind], text)) and _passes(kind, text) and (kind != "phone" or bool(re.search(r"[0-9][ ().-]+[0-9]", text)))


def span_text(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text.

    Returns doc_id, the number of pattern finds of each kind, the hash of their list, and
    ``spans``, the list of all finds: kind:start:end in code points, end exclusive, by kind
    and start.  A null text counts as empty; repeated rows are separate; other columns
    are ignored.
    """
    tagger = train_tagger(docs)
    weights = tagger and tagger.to_bytes()

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = weights and Tagger.from_bytes(weights)
        for batch in batches:
            found = [all_spans(t or "", own) for t in batch["text"]]
            out = {"doc_id": batch["doc_id"]}
            out |= {f"n_{k}": [sum(s[0] == k for s in base) for base, _ in found] for k in KINDS}
            out["base_sha256"] = [hashlib.sha256(span_text(base).encode()).hexdigest() for base, _ in found]
            yield pd.DataFrame(out | {"spans": [span_text(spans) for _, spans in found]})

    counts = ", ".join(f"n_{k} bigint" for k in KINDS)
    return docs.select("doc_id", "text").mapInPandas(apply, f"doc_id bigint, {counts}, base_sha256 string, spans string")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Put the kind in brackets in place of each find; ``n_chars``, if there, follows the new text.

    All rows and columns stay, and texts without finds are unchanged, nulls included.
    """
    tagger = train_tagger(docs)
    weights = tagger and tagger.to_bytes()

    def mask(text: str, own: Tagger | None) -> str:
        parts, at = [], 0
        for kind, a, b in sorted(all_spans(text, own)[1], key=lambda s: (s[1], -s[2])):
            if a >= at:
                parts += [text[at:a], f"[{kind.upper()}]"]
            at = max(at, b)
        return "".join([*parts, text[at:]])

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = weights and Tagger.from_bytes(weights)
        for texts in batches:
            yield pd.Series([t and mask(t, own) for t in texts], dtype=object)

    apply.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    masked = docs.withColumn("text", F.pandas_udf(apply, "string")("text"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked

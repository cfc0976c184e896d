"""Find and mask personal data: e-mail and IP addresses, card and phone numbers.

Patterns find the plain cases.  A skip-chain conditional random field then labels
the other tokens that hold digits or an at sign: neighbours share a potential, and
so do distant tokens with the same content, so a number that is recognised in
one place is also found where its surroundings hide it.  Its weights are fitted to
the patterns' own labels, and loopy message passing gives each token's label.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
#: Documents and tokens used to fit the weights, and how sure a label must be.
FIT_DOCUMENTS, FIT_TOKENS, SURE = 2_000, 50_000, 0.95
ROUNDS = 10
#: What two tokens with the same content gain by the same label, before the sample is seen.
EQUAL_AGREE = 3.0

_HINT = re.compile("[0-9@]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"\S+")
_NOT_DIGITS = re.compile("[^0-9]+")
_EDGES = "()[]{}<>\"'.,;:!?|=#$%&*"

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of each pattern's leftmost matches that pass its test, by kind and start."""
    spans, done = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            done = m.end()
            spans.append((0, start, done))
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(x := p.lstrip("0")) < 4 and int(x or 0) < 256 for p in m[0].split("."))]
    spans += [(2, *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _NOT_DIGITS.sub("", m[0])) <= 19 and luhn(d)]
    return spans + [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]


def _features(token: str) -> list[bool]:
    digits = _NOT_DIGITS.sub("", token)
    n = len(digits)
    return [True, "@" in token, "@" in token and "." in token.rpartition("@")[2], token.count(".") == 3 and n > 3,
            13 <= n <= 19, 13 <= n <= 19 and luhn(digits), 9 <= n <= 15, n < 4, 4 <= n < 9, n > 19,
            token[0] == "+", "-" in token, "(" in token, any(map(str.isalpha, token))]


@dataclass
class Graph:
    """The tokens of a document that may be personal data, and which of them share a potential."""

    spans: np.ndarray  # start and end of each token without the signs around it
    features: np.ndarray
    labels: np.ndarray  # by the patterns; OTHER where none matched
    links: np.ndarray  # rows of two tokens and the kind of link: 0 neighbours, 1 the same content


def graph(text: str, found: list[Span]) -> Graph | None:
    """None if the patterns account for every token that holds a digit or an at sign."""
    tokens, order = [], []
    for i, m in enumerate(_TOKEN.finditer(text)):
        if _HINT.search(m[0]) and (core := m[0].strip(_EDGES)):
            start = m.start() + m[0].index(core)
            tokens.append((start, start + len(core)))
            order.append(i)
    if not tokens:
        return None
    spans = np.array(tokens)
    labels = np.full(len(tokens), OTHER)
    for kind, start, end in reversed(found):
        labels[np.searchsorted(spans[:, 1], start, "right"):np.searchsorted(spans[:, 0], end)] = kind
    links, last = [], {}
    for i, (start, end) in enumerate(tokens):
        if i and order[i] == order[i - 1] + 1:
            links.append((i - 1, i, 0))
        core = text[start:end]
        key = digits if len(digits := _NOT_DIGITS.sub("", core)) > 6 and "@" not in core else core.lower()
        if key in last:
            links.append((last[key], i, 1))
        last[key] = i
    return Graph(spans, np.array([_features(text[a:b]) for a, b in tokens], float), labels, np.array(links, int).reshape(-1, 3))


def _around(g: Graph) -> np.ndarray:
    """How many neighbours and equal tokens of each token have each label."""
    counts = np.zeros((len(g.labels), 2, OTHER + 1))
    for a, b in ((0, 1), (1, 0)):
        np.add.at(counts, (g.links[:, a], g.links[:, 2], g.labels[g.links[:, b]]), 1)
    return counts.reshape(len(counts), -1)


@dataclass
class Field:
    """Weights of the random field: of features by label, and of pairs of labels for both kinds of links."""

    own: np.ndarray
    pair: np.ndarray

    def added(self, text: str, found: list[Span]) -> list[Span]:
        """Spans that the patterns missed, apart from theirs."""
        g = graph(text, found)
        if g is None or (g.labels != OTHER).all():
            return []
        belief = g.features @ self.own
        fixed = g.labels != OTHER
        belief[fixed] = -50
        belief[fixed, g.labels[fixed]] = 0
        if len(g.links):
            a, b, kind = np.vstack([g.links, g.links[:, [1, 0, 2]]]).T
            back = np.roll(np.arange(len(a)), len(a) // 2)
            sent = np.zeros((len(a), OTHER + 1))
            total = belief
            for _ in range(ROUNDS):
                joint = (total[a] - sent[back])[:, :, None] + self.pair[kind]
                top = joint.max(1)
                new = top + np.log(np.exp(joint - top[:, None]).sum(1))
                sent = (sent + new - new.max(1, keepdims=True)) / 2
                total = belief.copy()
                np.add.at(total, b, sent)
            belief = total
        chance = np.exp(belief - belief.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        label = chance.argmax(1)
        new = ~fixed & (label != OTHER) & (chance.max(1) >= SURE)
        return [(int(label[i]), *map(int, g.spans[i])) for i in np.flatnonzero(new)]

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """The patterns' spans, and those added to them; a text may have only the latter."""
        if not _HINT.search(text):
            return [], []
        found = plain_spans(text)
        return found, self.added(text, found)


def fit_field(docs: DataFrame) -> Field:
    """Fit the weights to the patterns' labels by pseudo-likelihood, on a bounded sample chosen by a hash of ids.

    Where the sample says nothing, tokens with the same content tend to the same label.
    """
    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"].to_pylist():
                if text and (g := graph(text, plain_spans(text))):
                    rows = np.hstack([g.features, _around(g), g.labels[:, None]])
                    yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float64()))], ["row"])

    some = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]"))
    ids = some.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCUMENTS)
    rows = some.join(F.broadcast(ids), "doc_id").select("text").mapInArrow(examples, "row array<double>")
    rows = rows.orderBy(F.xxhash64("row"), "row").limit(FIT_TOKENS).collect()
    n, k = len(_features("0")), OTHER + 1
    prior = np.vstack([np.zeros((n + k, k)), EQUAL_AGREE * np.eye(k)])
    weights = prior.copy()
    if rows:
        data = np.array([r for r, in rows])
        x, y = data[:, :-1], np.eye(k)[data[:, -1].astype(int)]
        x[:, n:] = np.minimum(x[:, n:], 3)
        for _ in range(400):
            p = x @ weights
            p = np.exp(p - p.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            weights += 0.5 * (x.T @ (y - p) / len(x) - 1e-4 * (weights - prior))
    pair = weights[n:].reshape(2, k, k)
    return Field(weights[:n], (pair + pair.transpose(0, 2, 1)) / 2)


def find(docs: DataFrame, field: Field) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs(doc_id, text)``.

    A span has its kind, start and end in code points, the end exclusive, and
    whether a pattern found it; spans are in the order of ``KINDS`` and then of
    starts.  Null and empty texts have none.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch["text"].to_pylist():
                plain, added = field.spans(text or "")
                both = sorted([(*s, True) for s in plain] + [(*s, False) for s in added])
                out.append([{"kind": KINDS[k], "start": a, "end": b, "plain": p} for k, a, b, p in both])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out, span)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, end: long, plain: boolean>>")


def mask(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind in brackets; overlapping spans become one."""
    def masked(text: str | None) -> str | None:
        spans = sorted((a, -b, k) for found in field.spans(text or "") for k, a, b in found)
        out, at = [], 0
        for start, end, kind in spans:
            if start >= at:
                out += [text[at:start], f"[{KINDS[kind]}]"]
            at = max(at, -end)
        return "".join([*out, text[at:]]) if out else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array([masked(t) for t in batch["text"].to_pylist()], batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)

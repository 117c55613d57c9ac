"""Find personal data in text: by fixed patterns, and by a model of how it is written.

A linear-chain conditional random field over word shapes finds phone, identity and account
numbers and addresses that the patterns don't cover. It is trained from a small labelled
table and decoded by Viterbi's algorithm for many token sequences at once.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelkit.udf_shipping import ship_by_value

ship_by_value(__name__)

KINDS = ("email", "ip", "card", "phone", "phone_like", "identity", "account", "address")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"[0-9]+")
TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|[^\w\s]|_")
TOKENS_AROUND = 12  # that are read on each side of numbers, enough for long street names; closer numbers share a run
CONTEXT_LETTERS = 96  # in which the tokens before a number are looked for
PART_TOKENS, SHARED_TOKENS = 96, 32  # longer runs are read in parts that share more tokens than any entity has
LEAST_CHANCE = 1.0  # mean log odds against no personal data of the tokens of a span

SPANS_TYPE = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
TAGS = ("other", *KINDS[4:])
STREETS = ("Street", "Road", "Avenue", "Lane", "Boulevard", "Drive")


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Leftmost matches of local part, @ and domain, found from each @ so that long words cost no extra time."""
    done = 0
    at = text.find("@")
    while at >= 0:
        if at >= done and (domain := DOMAIN.match(text, at)):
            local = text[done:at]
            start = done + len(local.rstrip(LOCAL_PART))
            if start < at:
                yield "email", start, domain.end()
                done = domain.end()
        done = max(done, at + 1)  # no local part holds an @
        at = text.find("@", at + 1)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Emails, IPv4 addresses, payment cards and international phone numbers, by kind and start."""
    spans = list(_emails(text))
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m.groups())]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return spans


def labelled_table(rows: int = 600, seed: int = 11) -> list[list[tuple[str, str]]]:
    """Made-up token sequences with a tag for each token."""
    rng = random.Random(seed)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choice(("an", "er", "ti", "on", "sh", "ré", "in", "lo", "ka", "mu")) for _ in range(rng.randint(1, 4)))
    names = lambda n: " ".join(word().capitalize() for _ in range(n))
    upper = lambda n: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=n))
    values = {
        "phone_like": lambda: rng.choice((f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}",
                                          f"0{digits(2)} {digits(3)} {digits(4)}", f"0{digits(2)}/{digits(7)}")),
        "identity": lambda: f"{digits(3)}-{digits(2)}-{digits(4)}",
        "account": lambda: f"{upper(2)}{digits(2)} " + " ".join(digits(4) for _ in range(rng.randint(4, 5))),
        "address": lambda: f"{digits(rng.randint(1, 4))} {names(rng.choice((1, 1, 2, 3)))} {rng.choice(STREETS)}",
    }
    others = (lambda: digits(rng.randint(1, 16)), lambda: f"{digits(1)}.{digits(1)}", lambda: f"20{digits(2)}-0{digits(1)}-1{digits(1)}",
              lambda: f"1{digits(1)}:{digits(2)}", lambda: f"${digits(2)}.{digits(2)}", lambda: f"version {digits(1)}.",
              lambda: f"{digits(3)}.{digits(2)}.{digits(3)}.{digits(2)}", lambda: f"{word()}.{digits(2)}@{word()}{digits(1)}.com",
              lambda: f"{digits(2)} {word()}", lambda: f"{digits(3)}-{digits(3)}",
              lambda: f'"{digits(3)}{word()}{digits(5)}"', lambda: f"{digits(4)}-{digits(4)}-{digits(4)}-{digits(4)}")
    table = []
    for _ in range(rows):
        parts = [(word() + rng.choice(("", "", ",", ".")), "other") for _ in range(rng.randint(0, 4))]
        for _ in range(rng.randint(1, 2)):
            tag = rng.choice((*values, *["other"] * len(values)))
            parts.append((values[tag]() if tag in values else rng.choice(others)(), tag))
            values_end = len(parts)
            parts += [(word() + rng.choice(("", ",", ".", "!!")), "other") for _ in range(rng.randint(1, 3))]
        if rng.random() < 0.3:
            del parts[values_end:]
        table.append([(token, tag) for text, tag in parts for token in TOKEN.findall(text)])
    return table


def _shape(token: str) -> str:
    if token.isdigit():
        return f"9{min(len(token), 8)}" + "0" * token.startswith("0")
    if token.isalpha():
        return ("A" if token[0].isupper() else "a") + ("A" if token[-1].isupper() else "a") + str(min(len(token), 3))
    return token


def token_features(tokens: list[str]) -> list[list[str]]:
    """Shapes of each token and its neighbours, and the word itself if it has capitals or is a sign."""
    shapes = ["<", "<", *map(_shape, tokens), ">", ">"]
    return [[f"s{shapes[i + 2]}", f"p{shapes[i + 1]}", f"n{shapes[i + 3]}", f"q{shapes[i]}{shapes[i + 1]}",
             f"m{shapes[i + 3]}{shapes[i + 4]}", f"b{shapes[i + 1]}{shapes[i + 2]}{shapes[i + 3]}",
             f"w{token}" if token.istitle() else "w"] for i, token in enumerate(tokens)]


class ShapeField:
    """A linear-chain conditional random field with TAGS as states."""

    def __init__(self, table: list[list[tuple[str, str]]], steps: int = 150):
        rows = [token_features([token for token, _ in row]) for row in table]
        self.names = {name: i for i, name in enumerate(sorted({n for row in rows for own in row for n in own}), 1)}
        self.weights = np.zeros((len(self.names) + 1, len(TAGS)))  # row 0 stands for features never seen, and stays 0
        self.moves = np.zeros((len(TAGS), len(TAGS)))
        self._fit(rows, [[TAGS.index(tag) for _, tag in row] for row in table], steps)

    def _padded(self, rows: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(row) for row in rows])
        ids = np.zeros((len(rows), lengths.max(), 7), np.int64)
        for i, row in enumerate(rows):
            ids[i, :len(row)] = [[self.names.get(name, 0) for name in own] for own in row]
        return ids, np.arange(lengths.max()) < lengths[:, None]

    def _fit(self, rows, tags, steps: int) -> None:
        """Maximise the likelihood of the tags, with a small penalty on weights, by adaptive gradient steps."""
        ids, real = self._padded(rows)
        n, length = real.shape
        gold = np.zeros((n, length, len(TAGS)))
        for i, row in enumerate(tags):
            gold[i, np.arange(len(row)), row] = 1
        pairs = np.einsum("ntk,ntl->kl", gold[:, :-1], gold[:, 1:])
        sums = [np.zeros_like(self.weights), np.zeros_like(self.moves)]
        for _ in range(steps):
            scores = np.exp(self.weights[ids].sum(axis=2)) * real[:, :, None]
            moves = np.exp(self.moves)
            forward, backward = np.zeros_like(scores), np.ones_like(scores)
            forward[:, 0] = scores[:, 0] / scores[:, 0].sum(axis=1, keepdims=True)
            for t in range(1, length):
                step = (forward[:, t - 1] @ moves) * scores[:, t]
                forward[:, t] = step / np.maximum(step.sum(axis=1, keepdims=True), 1e-300)
            for t in range(length - 2, -1, -1):
                step = (scores[:, t + 1] * backward[:, t + 1]) @ moves.T
                step = np.where(real[:, t + 1, None], step, 1)
                backward[:, t] = step / step.sum(axis=1, keepdims=True)
            chance = forward * backward
            chance /= np.maximum(chance.sum(axis=2, keepdims=True), 1e-300)
            joint = forward[:, :-1, :, None] * moves * (scores * backward)[:, 1:, None, :]
            joint /= np.maximum(joint.sum(axis=(2, 3), keepdims=True), 1e-300)
            slope = np.zeros_like(self.weights)
            np.add.at(slope, ids[real], ((gold - chance)[real])[:, None, :])
            slope[0] = 0
            for own, change, total in zip((self.weights, self.moves), (
                    slope - 0.05 * self.weights, pairs - joint.sum(axis=(0, 1)) - 0.05 * self.moves), sums):
                total += change * change
                own += 0.3 * change / np.sqrt(total + 1e-8)

    def decode(self, rows: list[list[list[str]]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The best tags of each sequence (Viterbi), and each token's score for its tag over that for none."""
        ids, real = self._padded(rows)
        scores = self.weights[ids].sum(axis=2)
        best, back = scores[:, 0], np.zeros(scores.shape, np.int64)
        for t in range(1, scores.shape[1]):
            ways = best[:, :, None] + self.moves
            back[:, t] = ways.argmax(axis=1)
            best = np.where(real[:, t, None], ways.max(axis=1) + scores[:, t], best)
            back[:, t] = np.where(real[:, t, None], back[:, t], np.arange(len(TAGS)))
        tags = np.zeros(real.shape, np.int64)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(scores.shape[1] - 1, 0, -1):
            tags[:, t - 1] = np.take_along_axis(back[:, t], tags[:, t, None], axis=1)[:, 0]
        odds = np.take_along_axis(scores, tags[:, :, None], axis=2)[:, :, 0] - scores[:, :, 0]
        return [(tags[i, :len(row)], odds[i, :len(row)]) for i, row in enumerate(rows)]


def _number_runs(text: str) -> Iterator[list[re.Match]]:
    """Whole tokens around each run of numbers; no number is in two runs."""
    number = NUMBER.search(text)
    while number:
        low = max(0, number.start() - CONTEXT_LETTERS)
        tokens = list(TOKEN.finditer(text, low, number.start()))
        if low and len(tokens) > 1:
            del tokens[0]  # may lack its beginning
        tokens = tokens[-TOKENS_AROUND:]
        since = 0
        for token in TOKEN.finditer(text, number.start()):
            tokens.append(token)
            since = 0 if NUMBER.match(token[0]) else since + 1
            if since == TOKENS_AROUND:
                break
        yield tokens
        number = NUMBER.search(text, tokens[-1].end())


def _entities(kind: str, tokens: list[re.Match], low: int, high: int) -> Iterator[tuple[int, int]]:
    """Split neighbours of one kind: a new one begins like the first, after a space, once the one before is complete."""
    first, digits, letters = low, 0, 0
    for i in range(low, high):
        token = tokens[i][0]
        complete = letters > 0 if kind == "address" else digits >= 9
        if (complete and tokens[i].start() > tokens[i - 1].end()
                and (token.isdigit(), token.isalpha()) == (tokens[first][0].isdigit(), tokens[first][0].isalpha())):
            yield first, i
            first, digits, letters = i, 0, 0
        digits += len(token) * token.isdigit()
        letters += len(token) * token.isalpha()
    yield first, high


def modelled_spans(texts: list[str], field: ShapeField, known: list[list[tuple[str, int, int]]]) -> list[list[tuple[str, int, int]]]:
    """Spans that the field finds in each text and that don't overlap the ``known`` ones."""
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    runs = [(i, tokens) for i, text in enumerate(texts) for tokens in _number_runs(text)]
    results = [(np.zeros(len(tokens), np.int64), np.zeros(len(tokens))) for _, tokens in runs]
    parts = [(run, first, min(first + PART_TOKENS, len(tokens))) for run, (_, tokens) in enumerate(runs)
             for first in range(0, max(1, len(tokens) - SHARED_TOKENS), PART_TOKENS - SHARED_TOKENS)]
    parts.sort(key=lambda part: part[2] - part[1])  # sequences of like length need little padding
    for at in range(0, len(parts), 1024):
        some = parts[at:at + 1024]
        decoded = field.decode([token_features([m[0] for m in runs[run][1][first:last]]) for run, first, last in some])
        for (run, first, last), own in zip(some, decoded):
            # Of the tokens that two parts share, each part gives the half that is farther from its end.
            low = first + SHARED_TOKENS // 2 if first else 0
            high = last - SHARED_TOKENS // 2 if last < len(runs[run][1]) else last
            for whole, values in zip(results[run], own):
                whole[low:high] = values[low - first:high - first]
    for (i, tokens), (tags, odds) in zip(runs, results):
        edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
        pieces = [piece for low, high in zip(edges, edges[1:]) if tags[low] for piece in _entities(TAGS[tags[low]], tokens, low, high)]
        for low, high in pieces:
            span = tokens[low].start(), tokens[high - 1].end()
            if (odds[low:high].mean() >= LEAST_CHANCE and any(m[0].isdigit() for m in tokens[low:high])
                    and not any(s < span[1] and span[0] < e for _, s, e in known[i])):
                found[i].append((TAGS[tags[low]], *span))
    return found


def find_personal_data(docs: DataFrame, text_column: str = "text",
                       table: list[list[tuple[str, str]]] | None = None) -> DataFrame:
    """Add ``personal_data``, an array of (kind, start, end) by kind and start, to every row of ``docs``.

    Offsets are in characters. Null and empty texts have an empty array. An existing column of that name is
    replaced. ``table`` has the labelled sequences to train on, by default made-up ones.
    """
    docs = docs.drop("personal_data")
    field = ShapeField(table or labelled_table())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(text_column).to_pylist()]
            spans = [pattern_spans(text) for text in texts]
            for own, more in zip(spans, modelled_spans(texts, field, spans)):
                own += sorted(more, key=lambda s: (KINDS.index(s[0]), s[1]))
            kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
            rows = [[dict(zip(("kind", "start", "end"), s)) for s in own] for own in spans]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, pa.list_(kind))],
                                             [*batch.schema.names, "personal_data"])

    return docs.mapInArrow(scan, T.StructType([*docs.schema.fields, T.StructField("personal_data", SPANS_TYPE)]))

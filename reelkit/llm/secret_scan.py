"""Find credentials in text: by fixed patterns, and by the formats of labelled credentials.

For each format an automaton is inferred from its examples: they form a prefix tree,
and states whose continuations are statistically compatible are merged. A candidate is a
secret if a credential format makes it likelier than the automaton of ordinary tokens.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelkit.udf_shipping import ship_by_value

ship_by_value(__name__)

# ASCII letters of the keywords in either case, spelt out so that the search can skip by first letter.
_KEYWORDS = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)
                     for word in ("password", "passwd", "secret", "token", "api_?key"))
ASSIGN = re.compile(rf"""(?:{_KEYWORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
KINDS = ("assign", "access", "hex", "inferred")

EXAMPLES = 80  # of each format
CONFIDENCE = 0.05  # of the test that keeps two states apart
MARGIN_BITS = 12.0  # by which a credential format must beat ordinary tokens
UNSEEN = 1e-4

SECRETS_TYPE = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))

_UPPER, _LOWER, _DIGIT = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
# Public formats of access keys: prefix, alphabet and length of the random part.
FORMATS = {
    "cloud_key": ("AKIA", _UPPER + _DIGIT, 16),
    "repository_token": ("ghp_", _UPPER + _LOWER + _DIGIT, 36),
    "payment_key": ("sk_live_", _UPPER + _LOWER + _DIGIT, 24),
    "service_key": ("AIza", _UPPER + _LOWER + _DIGIT + "_-", 35),
    "base64_secret": ("", _UPPER + _LOWER + _DIGIT + "+/", 40),
}
ORDINARY = "ordinary"


def labelled_tokens(examples: int = EXAMPLES, seed: int = 7) -> list[tuple[str, str]]:
    """(format, token) examples made up at random: credentials of public formats, and ordinary long tokens."""
    rng = random.Random(seed)
    draw = lambda alphabet, n: "".join(rng.choices(alphabet, k=n))
    rows = [(name, prefix + draw(alphabet, n)) for name, (prefix, alphabet, n) in FORMATS.items() for _ in range(examples)]
    for _ in range(examples):
        words = [draw(_LOWER, rng.randint(2, 9)) for _ in range(rng.randint(2, 5))]
        date = f"20{draw('012', 1)}{draw(_DIGIT, 1)}-{draw('0', 1)}{draw('123456789', 1)}-1{draw(_DIGIT, 1)}"
        rows += [(ORDINARY, x) for x in (
            "-".join([*words, draw(_DIGIT, 2)]), "_".join(w.capitalize() for w in words) + draw(_DIGIT, 1),
            "/".join([*words, date]), "".join(words) + draw(_DIGIT, 3), "".join(words).upper() + draw(_DIGIT, 2),
            "".join(w.capitalize() for w in words) + draw(_DIGIT, 2), draw(_DIGIT, rng.randint(16, 20)), date + "-" + words[0])]
    return rows


def _symbol(character: str) -> str:
    return "9" if character.isdigit() else "a" if character.islower() else "A" if character.isupper() else character


class FormatAutomaton:
    """A probabilistic automaton over character classes, inferred from example tokens."""

    def __init__(self, tokens: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.seen: list[dict[str, int]] = [defaultdict(int)]
        for token in tokens:
            state = 0
            for symbol in [*map(_symbol, token), ""]:  # "" ends a token
                self.seen[state][symbol] += 1
                if symbol:
                    if symbol not in self.next[state]:
                        self.next[state][symbol] = len(self.next)
                        self.next.append({})
                        self.seen.append(defaultdict(int))
                    state = self.next[state][symbol]
        self._merge_states()

    def _alike(self, a: int, b: int, depth: int = 6) -> bool:
        """Whether two states and what follows them don't differ beyond chance (Hoeffding's bound)."""
        n, m = sum(self.seen[a].values()), sum(self.seen[b].values())
        if not n or not m:
            return True
        bound = math.sqrt(0.5 * math.log(2 / CONFIDENCE)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
        if any(abs(self.seen[a].get(s, 0) / n - self.seen[b].get(s, 0) / m) > bound for s in {*self.seen[a], *self.seen[b]}):
            return False
        return depth == 0 or all(self._alike(self.next[a][s], self.next[b][s], depth - 1)
                                 for s in self.next[a].keys() & self.next[b].keys())

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to a state and its successors."""
        waiting = [(into, tree)]
        while waiting:
            into, tree = waiting.pop()
            for symbol, n in self.seen[tree].items():
                self.seen[into][symbol] += n
            for symbol, child in self.next[tree].items():
                if symbol in self.next[into]:
                    waiting.append((self.next[into][symbol], child))
                else:
                    self.next[into][symbol] = child

    def _merge_states(self) -> None:
        kept = [0]
        while True:
            edges = [(s, symbol, t) for s in kept for symbol, t in self.next[s].items() if t not in kept]
            if not edges:
                return
            parent, symbol, state = edges[0]
            same = next((k for k in kept if self._alike(k, state)), None)
            if same is None:
                kept.append(state)
            else:
                self.next[parent][symbol] = same
                self._fold(same, state)

    def bits(self, token: str) -> float:
        """Log2 likelihood of the token's character classes."""
        state, total = 0, 0.0
        for symbol in [*map(_symbol, token), ""]:
            n = sum(self.seen[state].values())
            total += math.log2(max(self.seen[state].get(symbol, 0) / n if n else 0, UNSEEN))
            state = self.next[state].get(symbol, state)
        return total


def infer_formats(rows: list[tuple[str, str]]) -> dict[str, FormatAutomaton]:
    """An automaton for each format of (format, token) rows."""
    tokens = defaultdict(list)
    for name, token in rows:
        tokens[name].append(token)
    return {name: FormatAutomaton(examples) for name, examples in tokens.items()}


def is_credential(token: str, formats: dict[str, FormatAutomaton]) -> bool:
    """Whether some credential format explains the token better than ordinary tokens do."""
    credential = max((a.bits(token) for name, a in formats.items() if name != ORDINARY), default=-math.inf)
    return credential - formats[ORDINARY].bits(token) >= MARGIN_BITS


def secret_spans(text: str | None, formats: dict[str, FormatAutomaton]) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret by start, in characters; ``inferred`` ones don't overlap the others."""
    text = text or ""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    fixed = sorted(span[1:] for span in spans)
    at = 0
    for m in CANDIDATE.finditer(text):
        token = m[0]
        if token.isalpha():
            continue
        while at < len(fixed) and fixed[at][1] <= m.start():
            at += 1
        if (at == len(fixed) or fixed[at][0] >= m.end()) and is_credential(token, formats):
            spans.append(("inferred", *m.span()))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def redact(text: str | None, spans: list[tuple[str, int, int]], mark: str = "[secret]") -> str | None:
    """The text with each run of overlapping spans replaced by ``mark``."""
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join(parts) + text[done:] if spans else text


def find_secrets(docs: DataFrame, text_column: str = "text", redacted: bool = False,
                 examples: list[tuple[str, str]] | None = None) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end) by start, to every row of ``docs``.

    With ``redacted`` the text column has ``[secret]`` in their place. Offsets are in characters of
    the text as given. Null and empty texts have an empty array. An existing column ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    formats = infer_formats(examples or labelled_tokens())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(text_column)
            texts = column.to_pylist()
            spans = [secret_spans(text, formats) for text in texts]
            if redacted:
                texts = pa.array([redact(*pair) for pair in zip(texts, spans)], column.type)
                batch = batch.set_column(batch.schema.get_field_index(text_column), text_column, texts)
            kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
            rows = [[dict(zip(("kind", "start", "end"), s)) for s in own] for own in spans]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, pa.list_(kind))],
                                             [*batch.schema.names, "secrets"])

    return docs.mapInArrow(scan, T.StructType([*docs.schema.fields, T.StructField("secrets", SECRETS_TYPE)]))

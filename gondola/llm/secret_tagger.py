"""Secrets in texts: known forms by pattern, others by a conditional random field over tokens."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.llm.text_features import LOWER, SHAPE, bounded_sample
from gondola.llm.words import mix, span_hashes

# Known forms: a value given to a name, an access key, a long hexadecimal number; the least length of the part that counts.
PATTERNS = {
    "assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 1, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
# Holds wherever one of the known forms does.
_ANY_FORM = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"""
KINDS = [*PATTERNS, "tagged"]
SECRETS = "array<struct<kind:string,start:bigint,end:bigint>>"

OUTSIDE, BEGIN, INSIDE = range(3)
BITS = 16
FEATURES = 9
WINDOW = 32
# Texts are tagged together up to so many bytes.
BYTES_TOGETHER = 1 << 22

# Kinds of bytes: 0 white space, 1 letters and digits, others as themselves; each token is of one kind.
_KIND = np.arange(256, dtype=np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[[c for c in range(256) if c >= 128 or chr(c).isalnum()]] = 1
_LENGTHS = np.array([2, 4, 8, 12, 16, 20, 24, 32, 41, 65])


class Tokens:
    """Tokens of some texts with their features."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
        kind = _KIND[data]
        change = np.flatnonzero(kind[1:] != kind[:-1]) + 1
        self.starts = change[kind[change] > 0]
        self.ends = change[kind[change - 1] > 0]
        self.begins = np.cumsum([1] + [len(t) + 1 for t in texts])
        self.text = np.searchsorted(self.begins, self.starts, "right") - 1
        self.features = self._features(data, len(texts))

    def _features(self, data: np.ndarray, n_texts: int) -> np.ndarray:
        """[FEATURES, tokens] places in the weight table: shape, word, words nearby, and marks of the whole text."""
        starts, ends, text = self.starts, self.ends, self.text
        classes = SHAPE[data]

        def share(mask: np.ndarray) -> np.ndarray:
            total = np.zeros(data.size + 1, np.int32)
            np.cumsum(mask, out=total[1:])
            return total[ends] - total[starts]

        size = ends - starts
        digits, capitals = share(classes == ord("0")), share(classes == ord("A"))
        turns = share(np.diff(classes, append=0) != 0)
        beyond_hex = share((LOWER[data] > ord("f")))
        shape = np.searchsorted(_LENGTHS, size, "right")
        for count, steps in ((digits, (1, 4)), (capitals, (1, 2)), (beyond_hex, (1, 2))):
            level = (count > 0).astype(np.int64) + (steps[1] * count > size) + (count == size)
            shape = shape * 4 + level
        shape = shape * 6 + np.searchsorted([2, 3, 5, 8, 12], turns, "right")
        # A long token with digits or many turns is known by its shape, any other one by its letters.
        drawn = (size >= 8) & ((digits > 0) | (turns > 3))
        word = np.where(drawn, mix(shape.astype(np.uint64)), span_hashes(LOWER[data], starts, ends))
        # The whole text: how much of it is digits, and how much is marks.
        marks = size * (_KIND[data[starts]] > 1) if starts.size else size
        total = np.maximum(np.bincount(text, size, n_texts), 1)
        whole = sum(4**k * np.searchsorted([0.02, 0.06, 0.15], np.bincount(text, part, n_texts) / total)
                    for k, part in enumerate((digits, marks)))

        def beside(values: np.ndarray, step: int) -> np.ndarray:
            """Value of the token ``step`` places on in the same text, else 0."""
            out = np.zeros_like(values)
            if values.size > abs(step):
                here, there = (slice(-step, None), slice(None, step)) if step < 0 else (slice(None, -step), slice(step, None))
                out[here] = np.where(text[here] == text[there], values[there], 0)
            return out

        shape = shape.astype(np.uint64)
        before = beside(word, -1)
        values = [shape, word, before, beside(word, -2), beside(word, -3), beside(word, 1), before + shape,
                  beside(word, -2) + shape, whole[text].astype(np.uint64) + shape * np.uint64(16)]
        return np.stack([(mix(v * np.uint64(2 * FEATURES + 1) + np.uint64(k)) >> np.uint64(64 - BITS)).astype(np.int32)
                         for k, v in enumerate(values)])


class SecretTagger:
    """Linear-chain conditional random field with the tags outside, begin and inside."""

    def __init__(self):
        self.weights = np.zeros((3, 1 << BITS))
        self.steps = np.zeros((3, 3))

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """[tokens, tags] scores of the tokens' own features."""
        return np.stack([sum(w[f] for f in features) for w in self.weights], axis=1)

    def transitions(self) -> np.ndarray:
        """Scores from tag to tag; inside never follows outside."""
        steps = self.steps.copy()
        steps[OUTSIDE, INSIDE] = -1e4
        return steps

    def fit(self, features: np.ndarray, tags: np.ndarray, rounds: int = 80, rate: float = 0.4, decay: float = 1e-5) -> None:
        """Learn from windows: features [FEATURES, windows, length], tags [windows, length]."""
        count, length = tags.shape
        rows, moved, moved_steps = np.arange(count), np.full_like(self.weights, 1e-8), np.full((3, 3), 1e-8)
        for _ in range(rounds):
            own = self.emissions(features.reshape(len(features), -1)).reshape(count, length, 3)
            own, steps = np.exp(own - own.max(2, keepdims=True)), np.exp(self.transitions())
            # Probabilities of tags and of neighbouring pairs over all sequences, scaled at every token, going forwards and backwards.
            ahead, back, scale = np.empty_like(own), np.ones_like(own), np.empty((count, length, 1))
            for t in range(length):
                ahead[:, t] = own[:, t] * (ahead[:, t - 1] @ steps if t else steps[OUTSIDE])
                scale[:, t] = ahead[:, t].sum(1, keepdims=True)
                ahead[:, t] /= scale[:, t]
            for t in range(length - 2, -1, -1):
                back[:, t] = (own[:, t + 1] * back[:, t + 1] / scale[:, t + 1]) @ steps.T
            error = ahead * back
            pairs = steps * np.einsum("nti,ntj->ij", ahead[:, :-1], (own * back / scale)[:, 1:])
            pairs[OUTSIDE] += error[:, 0].sum(0)
            np.add.at(pairs, (tags[:, :-1], tags[:, 1:]), -1)
            np.add.at(pairs, (OUTSIDE, tags[:, 0]), -1)
            for t in range(length):
                error[rows, t, tags[:, t]] -= 1
            for tag in range(3):
                slope = np.bincount(features.ravel(), np.broadcast_to(error[..., tag], features.shape).ravel(), 1 << BITS) / count
                slope += decay * self.weights[tag]
                moved[tag] += slope**2
                self.weights[tag] -= rate * slope / np.sqrt(moved[tag])
            pairs /= count
            moved_steps += pairs**2
            self.steps -= rate * pairs / np.sqrt(moved_steps)

    def tag(self, tokens: Tokens) -> np.ndarray:
        """Most likely tags of every token, each text decoded as one sequence."""
        tags = np.zeros(tokens.text.size, np.int8)
        if not tags.size:
            return tags
        own, steps = self.emissions(tokens.features), self.transitions()
        # If no token's own score outweighs what two transitions can add, the text is outside throughout.
        lift = own[:, 1:].max(1) - own[:, OUTSIDE] + 2 * max(0.0, float(steps.max() - steps[OUTSIDE, OUTSIDE]))
        first = np.flatnonzero(np.diff(tokens.text, prepend=-1))
        size = np.diff(first, append=tags.size)
        open_ = np.maximum.reduceat(lift, first) > 0
        first, size = first[open_], size[open_]
        order = np.argsort(-size, kind="stable")
        first, size = first[order], size[order]
        if not size.size:
            return tags
        # All texts go step by step together, the longest ones to the end.
        active = np.searchsorted(-size, -np.arange(size[0]), "left")
        came = [np.zeros((size.size, 3), np.int8)]
        score = own[first] + steps[OUTSIDE]
        last = np.zeros(size.size, np.int8)
        for t in range(1, size[0]):
            k = active[t]
            last[k:score.shape[0]] = score[k:].argmax(1)
            paths = score[:k, :, None] + steps
            came.append(paths.argmax(1).astype(np.int8))
            score = paths.max(1) + own[first[:k] + t]
        last[:score.shape[0]] = score.argmax(1)
        for t in range(size[0] - 1, -1, -1):
            k = active[t]
            tags[first[:k] + t] = last[:k]
            last[:k] = came[t][np.arange(k), last[:k]]
        return tags


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, place in KINDS, end) of the known forms, leftmost and not overlapping within a kind."""
    return [(m.start(), kind, m.end()) for kind, (pattern, part, least) in enumerate(PATTERNS.values())
            for m in pattern.finditer(text) if len(m.group(part)) >= least]


def _made_up_secret(dice: random.Random) -> tuple[str, str, str]:
    """Random text before, the value and text after it, in forms that people use; no value is a real one."""
    letters, hexes = string.ascii_letters + string.digits, "0123456789abcdef"
    alphabet = dice.choice([hexes, hexes.upper(), letters, letters, letters + "+/", letters + "-_"])
    value = "".join(dice.choices(alphabet, k=dice.randint(20, 64)))
    if dice.random() < 0.2:
        value = ".".join([value, *("".join(dice.choices(letters, k=dice.randint(12, 40))) for _ in range(2))])
    if dice.random() < 0.2:
        value = dice.choice(["sk-", "pk_", "gh_", "xo-", "key-"]) + value
    name = dice.choice(["password", "passwd", "secret", "token", "api_key", "apikey", "auth", "credential", "access key",
                        "private_key", "client_secret", "Bearer", "key"])
    quote = dice.choice(["", "", '"', "'"])
    before = name + dice.choice([" = ", "=", ": ", ":", " ", " is ", " := "]) if dice.random() < 0.8 else ""
    return (before.upper() if dice.random() < 0.1 else before) + quote, value, quote


def _training_text(text: str, dice: random.Random) -> tuple[bytes, list[tuple[int, int]]]:
    """The text with one made-up secret at a gap between words, and the byte ranges of all its secret values."""
    found = [m.span(part) for pattern, part, least in PATTERNS.values() for m in pattern.finditer(text) if len(m.group(part)) >= least]
    gaps = [i for i in (dice.randrange(len(text) + 1) for _ in range(50))
            if (i in (0, len(text)) or text[i - 1] == " ") and not any(a < i < b for a, b in found)]
    at = gaps[0] if gaps else len(text)
    before, value, after = _made_up_secret(dice)
    start = at + len(before)
    added = len(before) + len(value) + len(after) + 1
    spans = [(a + added * (a >= at), b + added * (a >= at)) for a, b in found] + [(start, start + len(value))]
    text = f"{text[:at]}{before}{value}{after} {text[at:]}"
    return text.encode(), [(len(text[:a].encode()), len(text[:b].encode())) for a, b in spans]


def train_tagger(texts: list[str], seed: int = 1) -> SecretTagger:
    """Train on ordinary texts with one made-up secret in each, beside those of known forms."""
    dice, tagger = random.Random(seed), SecretTagger()
    made = [_training_text(t, dice) for t in texts if t]
    if not made:
        return tagger
    tokens = Tokens([t for t, _ in made])
    tags = np.zeros(tokens.starts.size, np.int64)
    for begin, (_, spans) in zip(tokens.begins, made, strict=False):
        for a, b in spans:
            low, high = np.searchsorted(tokens.starts, [begin + a, begin + b])
            tags[low:high] = INSIDE
            tags[low:low + 1] = BEGIN
    # Windows with a secret or a token of digits or great length teach most; of the others, one in 16 is used.
    size = tokens.ends - tokens.starts
    whole = tags.size // WINDOW * WINDOW
    if not whole:
        return tagger
    telling = ((tags > 0) | (size >= 16)).astype(bool)[:whole].reshape(-1, WINDOW).any(1)
    telling |= np.arange(telling.size) % 16 == 0
    # A window must not start within a secret.
    windows = tags[:whole].reshape(-1, WINDOW)
    telling &= windows[:, 0] != INSIDE
    tagger.fit(tokens.features[:, :whole].reshape(FEATURES, -1, WINDOW)[:, telling], windows[telling])
    return tagger


def _tagged_spans(tagger: SecretTagger, texts: list[bytes]) -> dict[int, list[tuple[int, int]]]:
    """Byte ranges of the secrets that the tagger sees, by text."""
    tokens = Tokens(texts)
    tags = tagger.tag(tokens)
    found: dict[int, list[tuple[int, int]]] = {}
    begins = np.flatnonzero(tags == BEGIN)
    others = np.append(np.flatnonzero(tags != INSIDE), tags.size)
    for first, after in zip(begins, others[np.searchsorted(others, begins, "right")], strict=True):
        text = int(tokens.text[first])
        offset = tokens.begins[text]
        found.setdefault(text, []).append((int(tokens.starts[first] - offset), int(tokens.ends[after - 1] - offset)))
    return found


def _secrets_of(text: bytes, known: bool, tagged: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Known and tagged secrets in code points; a tagged one that overlaps a known one adds nothing."""
    found = known_secrets(text.decode()) if known else []
    spans = [(len(text[:a].decode()), len(text[:b].decode())) for a, b in tagged]
    return sorted(found + [(a, len(PATTERNS), b) for a, b in spans if not any(a < end and start < b for start, _, end in found)])


def find_secrets(docs: DataFrame, training_rows: int = 2_000) -> DataFrame:
    """Add ``secrets`` to every row of ``docs`` (doc_id, text and any other columns).

    It lists kind, start and end (code points, end exclusive) of all secrets by
    start, then kind: assign, access and hex are the known forms, tagged are
    further ones that the tagger finds.  The tagger learns from at most
    ``training_rows`` texts, chosen by a hash of doc_id, with made-up secrets
    put in.  Null and empty texts have none; equal texts have equal ones.  A
    column named secrets is replaced.  An empty table gives an empty result.
    """
    docs = docs.drop("secrets")
    sample = [r["text"] for r in bounded_sample(docs.select("doc_id", "text"), training_rows).toLocalIterator()]
    shared = docs.sparkSession.sparkContext.broadcast(train_tagger(sample))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = shared.value
        for batch in batches:
            column = batch.column("text")
            known = pc.fill_null(pc.match_substring_regex(column, pattern=_ANY_FORM), False).to_pylist()
            texts = [t or b"" for t in column.cast(pa.binary()).to_pylist()]
            secrets, first, size = [], 0, 0
            for i, text in enumerate(texts):
                size += len(text)
                if size >= BYTES_TOGETHER or i == len(texts) - 1:
                    tagged = _tagged_spans(tagger, texts[first:i + 1])
                    for k in range(first, i + 1):
                        spans = tagged.get(k - first, [])
                        found = _secrets_of(texts[k], known[k], spans) if known[k] or spans else []
                        secrets.append([{"kind": KINDS[n], "start": a, "end": b} for a, n, b in found])
                    first, size = i + 1, 0
            yield batch.append_column("secrets", pa.array(secrets, kind))

    return docs.mapInArrow(find, docs.withColumn("secrets", F.array().cast(SECRETS)).schema)


def report_secrets(docs: DataFrame) -> DataFrame:
    """Number of secrets of each known form per document, a digest of their places, and the places of all secrets."""
    found = find_secrets(docs.select("doc_id", "text"))

    def of_kind(kind: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"] == kind)

    def places(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("secrets", lambda s: s["kind"] != "tagged")
    return found.select("doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
                        F.sha2(places(known), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))

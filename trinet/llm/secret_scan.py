"""Find credentials in texts: by three patterns, and by a character network for the rest.

The network is a small convolution over the characters of a candidate and those
around it, with pooling over the whole candidate.  It learns from what the patterns
find in the corpus, from strings made at random in the formats of common
credentials, and from long strings that are none.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trinet.llm.batches import row_slices, texts
from trinet.llm.tables import with_fields, write_table
from trinet.storage import checkpoint

KINDS = ("assign", "access", "hex", "other")
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")

# Characters seen before and after a candidate.
BEFORE, AFTER = 24, 8
# Random examples of each label, from which the network starts.
RANDOM_EXAMPLES = 2_000
# Times that the tasks go through all findings of the corpus, and findings in a task.
PASSES, TASK_FINDINGS = 3, 20_000
# Candidates in one step of training, and steps of a raw score told apart by the thresholds.
_STEP, _SCORE_STEPS = 128, 256
# Share of the held-out credentials that each threshold must let through.
RECALL = 0.95
# Share of the held-out strings that are none which a threshold may let through, even if recall suffers.
FALSE_ALARMS = 0.001

_WIDTH, _FILTERS, _SYMBOLS = 5, 16, 256
_BLOCK = 1 << 18
_BREAK = "\n" * BEFORE


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of every match of the three patterns, in that order."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _candidates(text: str, known: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Spans of all candidates, and which of them touch a known span."""
    spans = np.array([m.span() for m in _CANDIDATE.finditer(text)], np.int64).reshape(-1, 2)
    starts, ends = np.sort([s for s, _, _ in known]), np.sort([e for _, _, e in known])
    return spans, np.searchsorted(starts, spans[:, 1]) > np.searchsorted(ends, spans[:, 0], side="right")


def _symbols(text: str, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters of each candidate and around it as numbers, and where each one's start.

    Characters of the candidate itself have numbers of their own.
    """
    points = np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 127)
    size = spans[:, 1] - spans[:, 0] + BEFORE + AFTER
    offsets = np.r_[0, np.cumsum(size)]
    at = np.arange(offsets[-1]) - np.repeat(offsets[:-1], size)
    inside = (at >= BEFORE) & (at < np.repeat(size - AFTER, size))
    return points[at + np.repeat(spans[:, 0] - BEFORE, size)].astype(np.int64) + 128 * inside, offsets


@dataclass
class SecretModel:
    """A trained network, with its calibration and one threshold for each alphabet."""

    taps: np.ndarray  # (place in the window, symbol, filter)
    bias: np.ndarray
    weights: np.ndarray  # of the largest and the mean answer of each filter, and a constant
    scale: np.ndarray  # calibration: slope and offset
    thresholds: np.ndarray  # least log-odds
    findings: int = 0  # different candidates of the corpus that it rests on

    def _pooled(self, symbols: np.ndarray, offsets: np.ndarray):
        answer = np.zeros((len(symbols) - _WIDTH + 1, _FILTERS), np.float32)
        for k in range(_WIDTH):
            answer += self.taps[k].take(symbols[k : k + len(answer)], 0)
        answer = np.maximum(answer + self.bias, 0)
        # Windows that reach into the next candidate do not count.
        size = np.diff(offsets) - _WIDTH + 1
        places = np.arange(size.sum()) + np.repeat(offsets[:-1] - np.r_[0, np.cumsum(size)[:-1]], size)
        answer, first = answer[places], np.r_[0, np.cumsum(size)[:-1]]
        best = np.maximum.reduceat(answer, first)
        mean = np.add.reduceat(answer, first) / size[:, None]
        return answer, places, size, np.c_[best, mean, np.ones(len(size))]

    def log_odds(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Calibrated logarithm of the odds that each candidate is a credential."""
        found, start = [], 0
        while start < len(offsets) - 1:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + _BLOCK, side="right")) - 1)
            part = symbols[offsets[start] : offsets[stop]]
            found.append(self._pooled(part, offsets[start : stop + 1] - offsets[start])[3] @ self.weights)
            start = stop
        return np.concatenate(found or [np.zeros(0)]) * self.scale[0] + self.scale[1]

    def accepted(self, text: str, spans: np.ndarray) -> np.ndarray:
        """Which candidates of a text reach the threshold of their alphabet."""
        symbols, offsets = _symbols(text, spans)
        return self.log_odds(symbols, offsets) >= self.thresholds[_alphabets(symbols, offsets)]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _alphabets(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """0 for candidates of digits and signs, 1 with letters too, 2 for letters and signs."""
    if len(offsets) == 1:
        return np.zeros(0, np.int64)
    char = symbols - 128
    digit = np.logical_or.reduceat((char >= 48) & (char < 58), offsets[:-1])
    letter = np.logical_or.reduceat(char >= 65, offsets[:-1])  # the letters and the underscore
    return np.where(letter, np.where(digit, 1, 2), 0)


def _learn(model: SecretModel, batches: Iterable[tuple[list[str], np.ndarray, np.ndarray]], rate: float = 0.01) -> None:
    """Improve the network in place by one step for each batch of windows, their labels and their weights."""
    values = [model.taps, model.bias, model.weights]
    slope, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step, (windows, labels, weights) in enumerate(batches, 1):
        symbols, offsets = _window_symbols(windows)
        answer, places, size, pooled = model._pooled(symbols, offsets)
        miss = (_logistic(pooled @ model.weights) - labels) * weights / len(labels)
        back = miss[:, None] * model.weights[:-1]
        best, mean = np.repeat(back[:, :_FILTERS], size, 0), np.repeat(back[:, _FILTERS:] / size[:, None], size, 0)
        top = answer == np.repeat(pooled[:, :_FILTERS].astype(np.float32), size, 0)
        flow = ((best * top + mean) * (answer > 0)).astype(np.float32)
        taps = np.stack([_sums(symbols[places + k], flow) for k in range(_WIDTH)])
        for v, g, s, q in zip(values, (taps, flow.sum(0), pooled.T @ miss), slope, square, strict=True):
            g = g + 1e-4 * v
            s += 0.1 * (g - s)
            q += 0.001 * (g * g - q)
            v -= rate * (s / (1 - 0.9**step)) / (np.sqrt(q / (1 - 0.999**step)) + 1e-8)


def _sums(symbols: np.ndarray, flow: np.ndarray) -> np.ndarray:
    """The rows of ``flow`` summed for each symbol."""
    order = np.argsort(symbols.astype(np.uint8), kind="stable")
    seen, first = np.unique(symbols[order], return_index=True)
    found = np.zeros((_SYMBOLS, flow.shape[1]), np.float32)
    found[seen] = np.add.reduceat(flow[order], first)
    return found


def _calibrate(model: SecretModel, raw: np.ndarray, alphabet: np.ndarray, truth: np.ndarray, count: np.ndarray) -> None:
    """Set calibration and thresholds from held-out findings, given as raw scores and how often each occurs."""
    order = np.argsort(raw, kind="stable")
    raw, alphabet, truth, count = raw[order], alphabet[order], truth[order], count[order]
    design = np.c_[raw, np.ones(len(raw))]
    # Both labels weigh the same, and all together as much as a few thousand findings.
    weight = count / np.maximum(np.bincount(truth, count, 2), 1)[truth] * min(count.sum(), RANDOM_EXAMPLES) / 2

    def loss(scale: np.ndarray) -> float:
        return weight @ np.logaddexp(0, (1 - 2 * truth) * (design @ scale)) + 5e-3 * np.sum((scale - [1, 0]) ** 2)

    for _ in range(30):  # logistic regression of the labels on the raw scores, lightly damped
        p = _logistic(design @ model.scale)
        curve = design.T @ (design * (weight * p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        move = np.linalg.solve(curve, design.T @ (weight * (p - truth)) + 1e-2 * (model.scale - [1, 0]))
        while loss(model.scale - move) > loss(model.scale) and np.abs(move).max() > 1e-9:
            move = move / 2
        model.scale = model.scale - move
    score = raw * model.scale[0] + model.scale[1]
    for a in range(3):
        good, bad = ((alphabet == a) & (truth == label) for label in (1, 0))
        if not good.any():  # nothing supports calling any string of this alphabet a credential
            model.thresholds[a] = np.inf
            continue
        # The highest threshold with enough recall and few false alarms, lowered halfway to the next string that is none.
        passed, alarms = np.cumsum(count[good]), np.cumsum(count[bad][::-1])
        first = np.searchsorted(passed, int((1 - RECALL) * passed[-1]), side="right")
        if len(alarms):
            worst = score[bad][::-1][np.searchsorted(alarms, int(FALSE_ALARMS * alarms[-1]), side="right")]
            first = max(first, np.searchsorted(score[good], worst, side="right"))
        least = score[good][first] if first < len(passed) else np.inf
        below = score[bad & (score < least)]
        model.thresholds[a] = (least + (below[-1] if len(below) else score[good][0])) / 2


def _train(windows: list[str], labels: np.ndarray, rounds: int = 12) -> SecretModel:
    """Fit the network, then its calibration and thresholds on a fifth of the findings held out."""
    rng = np.random.default_rng(11)
    order = rng.permutation(len(windows))
    held, learnt = order[: len(order) // 5], order[len(order) // 5 :]
    model = SecretModel(
        rng.normal(0, 0.1, (_WIDTH, _SYMBOLS, _FILTERS)).astype(np.float32), np.zeros(_FILTERS, np.float32),
        rng.normal(0, 0.1, 2 * _FILTERS + 1), np.array([1.0, 0.0]), np.zeros(3),
    )
    balance = len(labels) / (2 * np.maximum(np.bincount(labels, minlength=2), 1))
    _learn(model, (
        ([windows[i] for i in batch], labels[batch], balance[labels[batch]])
        for _ in range(rounds) for batch in np.array_split(rng.permutation(learnt), max(1, len(learnt) // _STEP))
    ))
    raw, alphabet = _raw_scores(model, [windows[i] for i in held])
    _calibrate(model, raw, alphabet, labels[held], np.ones(len(held)))
    return model


def _raw_scores(model: SecretModel, windows: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The score of each window before calibration, and its alphabet."""
    symbols, offsets = _window_symbols(windows)
    return replace(model, scale=np.array([1.0, 0.0])).log_odds(symbols, offsets), _alphabets(symbols, offsets)


def _window_symbols(windows: list[str]) -> tuple[np.ndarray, np.ndarray]:
    ends = np.cumsum([len(w) for w in windows])
    spans = np.c_[np.r_[0, ends[:-1]] + BEFORE, ends - AFTER]
    return _symbols("".join(windows), spans)


def _random_examples(rng: np.random.Generator, count: int) -> tuple[list[str], list[str]]:
    """Strings drawn at random in the formats of credentials, and long strings that are none."""
    lower, upper, digits = string.ascii_lowercase, string.ascii_uppercase, string.digits
    mixed = lower + upper + digits

    def draw(alphabet: str, low: int, high: int) -> str:
        return "".join(rng.choice(list(alphabet), rng.integers(low, high + 1)))

    def words(sign: str, low: int, high: int) -> str:
        return sign.join(draw(lower, 2, 9) for _ in range(rng.integers(low, high + 1)))

    secrets = [
        lambda: "AKIA" + draw(upper + digits, 16, 16),
        lambda: "ghp_" + draw(mixed, 36, 36),
        lambda: "sk_live_" + draw(mixed, 24, 32),
        lambda: "xoxb-" + draw(digits, 11, 12) + "-" + draw(mixed, 24, 24),
        lambda: "AIza" + draw(mixed + "-_", 35, 35),
        lambda: ".".join(["eyJ" + draw(mixed, 17, 33), "eyJ" + draw(mixed, 30, 90), draw(mixed + "-_", 43, 43)]),
        lambda: draw(mixed + "+/", 40, 64) + rng.choice(["", "=", "=="]),
        lambda: draw(digits + "abcdef", 32, 64),
    ]
    others = [
        lambda: words(".", 2, 4) + "/" + words("/", 1, 4),
        lambda: words("-", 3, 6),
        lambda: words("_", 3, 6) + rng.choice(["", ".py", ".html", ".txt"]),
        lambda: draw(lower, 12, 30).capitalize() + rng.choice(["", ".", "..."]),
        lambda: f"{rng.integers(1990, 2040)}-{rng.integers(10, 13)}-{rng.integers(10, 29)}T{rng.integers(10, 24)}",
        lambda: ".".join(str(rng.integers(100, 256)) for _ in range(4)),
        lambda: str(rng.choice(["-", "=", "_", ".", "+"])) * int(rng.integers(12, 80)),
        lambda: "-".join(draw(digits, 3, 4) for _ in range(4)),
    ]
    return tuple([kinds[i % len(kinds)]() for i in range(count)] for kinds in (secrets, others))


def _findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in row_slices(batch, "text"):
            text = _BREAK + _BREAK.join(texts(rows, "text")) + _BREAK
            spans, labels = _candidates(text, pattern_spans(text))
            windows = [text[s - BEFORE : e + AFTER] for s, e in spans.tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(windows, pa.string()), pa.array(labels)], ["finding", "secret"])


def _balanced(windows: list[str], secret: np.ndarray, made: tuple[list[str], list[str]], rng: np.random.Generator):
    """Findings with random examples of both labels among them, in batches whose labels weigh the same.

    Known credentials also come without the words that gave them away.
    """
    around = [w for w, s in zip(windows, secret, strict=True) if not s] or ["\n" * (BEFORE + AFTER)]

    def framed(strings: list[str]) -> list[str]:
        frames = rng.integers(0, len(around), len(strings))
        return [around[i][:BEFORE] + s + around[i][-AFTER:] for i, s in zip(frames, strings, strict=True)]

    bare = framed([w[BEFORE:-AFTER] for w, s in zip(windows, secret, strict=True) if s])
    share = len(windows) // 4 + 1
    more = [framed([strings[i] for i in rng.integers(0, len(strings), share)]) for strings in made]
    windows = [*windows, *bare, *more[0], *more[1]]
    labels = np.r_[secret.astype(np.int64), np.repeat([1, 1, 0], [len(bare), share, share])]
    order = rng.permutation(len(windows))
    # Long strings share a batch with fewer others.
    ends = np.cumsum([len(windows[i]) for i in order])
    step = np.maximum(np.arange(len(order)) // _STEP, ends // _BLOCK)
    for batch in np.split(order, np.flatnonzero(np.diff(step)) + 1):
        truth = labels[batch]
        yield [windows[i] for i in batch], truth, len(truth) / (2 * np.maximum(np.bincount(truth, minlength=2), 1))[truth]


def _one_pass(findings: DataFrame, model: SecretModel, made: tuple[list[str], list[str]], rate: float,
              times: int) -> SecretModel:
    """Let every task improve the network on its findings, and take the mean of what they learnt."""
    shared = findings.sparkSession.sparkContext.broadcast((model, made))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, made = shared.value
        own = replace(start, taps=start.taps.copy(), bias=start.bias.copy(), weights=start.weights.copy())
        rng, count = np.random.default_rng(TaskContext.get().partitionId()), 0

        def steps():
            nonlocal count
            for batch in batches:
                count += len(batch)
                for _ in range(times):
                    yield from _balanced(batch["finding"].to_pylist(), batch["secret"].to_numpy(zero_copy_only=False), made, rng)

        _learn(own, steps(), rate)
        values = np.concatenate([v.ravel() for v in (own.taps, own.bias, own.weights)]).astype(np.float64)
        yield pa.RecordBatch.from_pydict({"count": [count], "learnt": [(values * count).tobytes()]})

    learnt = findings.mapInArrow(learn, "count BIGINT, learnt BINARY").rdd.map(lambda r: (r[0], np.frombuffer(r[1])))
    count, total = learnt.treeReduce(lambda x, y: (x[0] + y[0], x[1] + y[1]))
    taps, bias, weights = np.split(total / count, np.cumsum([model.taps.size, model.bias.size]))
    taps, bias = taps.reshape(model.taps.shape).astype(np.float32), bias.astype(np.float32)
    return replace(model, taps=taps, bias=bias, weights=weights, findings=count)


def fit_secret_model(documents: DataFrame, passes: int = PASSES, task_findings: int = TASK_FINDINGS) -> SecretModel:
    """Train on all candidates of the column ``text``, labelled by whether a pattern matches them.

    The network starts from random examples, so that there is one for any corpus, an empty
    one included.  Then the tasks go through all different candidates of all texts, each
    through about ``task_findings`` of them, and what they learn is averaged after each pass.  A
    fifth of the candidates is held out; all of these set the thresholds.
    """
    made = _random_examples(np.random.default_rng(12), RANDOM_EXAMPLES)
    frame = "\n" * BEFORE, "\n" * AFTER
    examples = [e.join(frame) for strings in made for e in strings]
    model = _train(examples, np.repeat([1, 0], RANDOM_EXAMPLES))
    findings = write_table(
        documents.select("text").where("text IS NOT NULL").mapInArrow(_findings, "finding string, secret boolean").distinct(),
        "findings",
    ).withColumn("place", F.xxhash64("finding"))
    held = findings.where("place % 5 = 0")
    learnt = findings.where("place % 5 <> 0")
    count = learnt.count()
    if count:
        # The same findings in the same order make a task on every run.
        learnt = checkpoint(learnt.repartition(count // task_findings + 1, "place").sortWithinPartitions("place", "finding"))
        times = min(3, -(-task_findings // count))  # small corpora take a few more steps
        for i in range(passes):
            model = _one_pass(learnt, model, made, 0.003 / (i + 1), times)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "finding"):
                windows, secret = rows["finding"].to_pylist(), rows["secret"].to_numpy(zero_copy_only=False).astype(np.int64)
                # Known credentials count without the words that gave them away too.
                windows += [w[BEFORE:-AFTER].join(frame) for w, s in zip(windows, secret) if s]
                raw, alphabet = _raw_scores(shared.value, windows)
                truth, own = np.r_[secret, np.ones(secret.sum(), np.int64)], np.arange(len(windows)) < len(rows)
                step = np.rint(raw * _SCORE_STEPS).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"step": step, "alphabet": alphabet, "truth": truth, "own": own.astype(np.int64)})

    scored = held.select("finding", "secret").mapInArrow(score, "step BIGINT, alphabet BIGINT, truth BIGINT, own BIGINT")
    counts = scored.groupBy("step", "alphabet", "truth").agg(F.count("own").alias("count"), F.sum("own").alias("own"))
    counts = counts.toPandas().astype(np.int64)  # one row per step of the score, however large the corpus
    fresh = _random_examples(np.random.default_rng(13), RANDOM_EXAMPLES // 5)
    raw, alphabet = _raw_scores(model, [e.join(frame) for strings in fresh for e in strings])
    _calibrate(
        model, np.r_[counts["step"] / _SCORE_STEPS, raw], np.r_[counts["alphabet"], alphabet],
        np.r_[counts["truth"], np.repeat([1, 0], len(fresh[0]))], np.r_[counts["count"], np.ones(len(raw))],
    )
    return replace(model, findings=model.findings + int(counts["own"].sum()))


def with_secrets(df: DataFrame, model: SecretModel, text: str = "text", name: str = "secrets") -> DataFrame:
    """Add the credentials in every whole text: an array of ``kind, start, end`` in order of start.

    Kinds are ``assign`` (a value of 12 or more characters given to a password, secret,
    token or key), ``access`` (access key ids), ``hex`` (16 or more hexadecimal digits)
    and ``other``: what the network accepts among the strings of 12 or more letters,
    digits and signs that touch no match of a pattern.  Places count code points from 0,
    ends are exclusive.  Null and empty texts have none.  An existing column ``name`` is
    replaced.  A string of any length is judged as a whole.
    """
    df = df.drop(name) if name != text else df
    shared = df.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for rows in row_slices(batch, text):
                values = texts(rows, text)
                # No pattern and no candidate reaches over a line break.
                joined = _BREAK + _BREAK.join(values) + _BREAK
                found = pattern_spans(joined)
                spans, touched = _candidates(joined, found)
                more = spans[model.accepted(joined, spans) & ~touched]
                found = sorted(found + [(s, 3, e) for s, e in more.tolist()])
                places = np.array(found, np.int64).reshape(-1, 3)
                size = np.array([len(v) for v in values]) + BEFORE
                starts = np.cumsum(size) - size + BEFORE
                owner = np.searchsorted(starts, places[:, 0], side="right") - 1
                begin = starts[owner] if len(owner) else owner
                spans = pa.StructArray.from_arrays(
                    [pa.array(np.array(KINDS, object)[places[:, 1]], pa.string()),
                     pa.array((places[:, 0] - begin).astype(np.int32)), pa.array((places[:, 2] - begin).astype(np.int32))],
                    fields=list(span),
                )
                offsets = np.searchsorted(owner, np.arange(len(values) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.ListArray.from_arrays(pa.array(offsets), spans)], [*rows.schema.names, name]
                )

    return df.mapInArrow(scan, with_fields(df, f"`{name}` array<struct<kind: string, start: int, end: int>>"))

"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in both directions, gives every byte a
probability for each language, and averages them over the whole text. It is
trained in numpy, by backpropagation through time, on a bounded sample of
labelled documents; labelling runs inside Spark tasks.

Texts are read in segments of ``SEGMENT`` bytes, each starting from a zero
state, so a long text is as parallel as many short ones. Every byte lies in
exactly one segment. Arrays are laid out as (units, segments).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscale.llm.common import read_table, text_bytes

UNKNOWN = "und"
SEGMENT = 128
PAD = 256
SEGMENTS_AT_ONCE = 2048
# Bound on the training sample: documents per language, and segments of each.
SAMPLE_DOCS = 400
SAMPLE_SEGMENTS = 4
UNITS = 8


@dataclass
class Direction:
    """One gated recurrent layer: input weights per byte value, recurrent weights, candidate bias."""

    inputs: np.ndarray  # (3 * units, 257): update gate, reset gate, candidate
    recurrent: np.ndarray  # (3 * units, units)

    def remembered(self, codes: np.ndarray) -> tuple[list[np.ndarray], list[tuple]]:
        """The state after each step over ``codes`` (steps, segments), and what backpropagation needs of it."""
        n = self.recurrent.shape[1]
        states, kept = [np.zeros((n, codes.shape[1]), np.float32)], []
        for code in codes:
            given, state = self.inputs[:, code], states[-1]
            gates = 0.5 * np.tanh(0.5 * (given[: 2 * n] + self.recurrent[: 2 * n] @ state)) + 0.5
            update, reset = gates[:n], gates[n:]
            candidate = np.tanh(given[2 * n :] + self.recurrent[2 * n :] @ (reset * state))
            kept.append((code, state, update, reset, candidate))
            states.append(candidate + update * (state - candidate))
        return states[1:], kept

    def run(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """The same states one by one, in one reused array: a gate is (tanh(x / 2) + 1) / 2, its halves folded into the weights."""
        n, width = self.recurrent.shape[1], codes.shape[1]
        scale = np.repeat(np.float32([0.5, 1]), [2 * n, n])[:, None]
        inputs, recurrent = self.inputs * scale, self.recurrent * np.float32(0.5)
        state, mixed, candidate = (np.zeros((n, width), np.float32) for _ in range(3))
        given, gates = np.empty((3 * n, width), np.float32), np.empty((2 * n, width), np.float32)
        for code in codes:
            np.take(inputs, code, axis=1, out=given, mode="clip")
            np.matmul(recurrent[: 2 * n], state, out=gates)
            gates += given[: 2 * n]
            np.tanh(gates, out=gates)
            gates += 1
            np.multiply(gates[n:], state, out=mixed)
            np.matmul(recurrent[2 * n :], mixed, out=candidate)
            candidate += given[2 * n :]
            np.tanh(candidate, out=candidate)
            state -= candidate
            state *= gates[:n]
            state *= 0.5
            state += candidate
            yield state

    def gradients(self, kept: list, wanted: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both weight tables, given the loss gradient of each step's state."""
        n = self.recurrent.shape[1]
        inputs, recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        one_hot = np.eye(PAD + 1, dtype=np.float32)
        carried = np.zeros_like(wanted[0])
        for (code, state, update, reset, candidate), own in zip(reversed(kept), reversed(wanted)):
            d = own + carried
            d_candidate = d * (1 - update) * (1 - candidate**2)
            d_update = d * (state - candidate) * update * (1 - update)
            d_mixed = self.recurrent[2 * n :].T @ d_candidate
            d_reset = d_mixed * state * reset * (1 - reset)
            gates = np.concatenate([d_update, d_reset])
            inputs += np.concatenate([gates, d_candidate]) @ one_hot[code]
            recurrent[: 2 * n] += gates @ state.T
            recurrent[2 * n :] += d_candidate @ (reset * state).T
            carried = d * update + d_mixed * reset + self.recurrent[: 2 * n].T @ gates
        inputs[:, PAD] = 0
        return inputs, recurrent


@dataclass
class LanguageModel:
    """A trained network and the languages it knows, in the order of its outputs."""

    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray  # (languages, 2 * units + 1), bias last

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Language probabilities of every byte: (steps, languages, segments)."""
        n = self.forward.recurrent.shape[1]
        logits = np.empty((len(codes), len(self.languages), codes.shape[1]), np.float32)
        for at, state in enumerate(self.forward.run(codes)):
            np.matmul(self.output[:, :n], state, out=logits[at])
        for at, state in enumerate(self.backward.run(codes[::-1])):
            logits[len(codes) - 1 - at] += self.output[:, n : 2 * n] @ state
        logits += self.output[:, 2 * n, None]
        return _softmax(logits)

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each language over all bytes of each text: (texts, languages)."""
        sizes = np.array([len(x) for x in texts])
        pieces = -(-sizes // SEGMENT)
        owner = np.repeat(np.arange(len(texts)), pieces)
        totals = np.zeros((len(texts), len(self.languages)))
        starts = np.repeat(np.cumsum(sizes) - sizes, pieces) + SEGMENT * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        ends = np.minimum(starts + SEGMENT, np.repeat(np.cumsum(sizes), pieces))
        data = np.frombuffer(b"".join(texts), np.uint8)
        for at in range(0, len(owner), SEGMENTS_AT_ONCE):
            part = slice(at, at + SEGMENTS_AT_ONCE)
            codes = _segments(data, starts[part], ends[part])
            sums = (self.scores(codes) * (codes != PAD)[:, None, :]).sum(axis=0)
            np.add.at(totals, owner[part], sums.T)
        return totals / np.maximum(sizes, 1)[:, None]


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def _segments(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bytes of the ranges as (SEGMENT, ranges); steps beyond a range's end hold PAD."""
    at = starts + np.arange(SEGMENT)[:, None]
    return np.where(at < ends, data[np.minimum(at, len(data) - 1)], PAD)


def train(texts: list[bytes], labels: list[str], units: int = UNITS, steps: int = 250, batch: int = 192, seed: int = 7) -> LanguageModel:
    """Fit a network to labelled texts of up to ``SEGMENT`` bytes; longer ones are cut there.

    Every byte of a text is trained towards its language; each language has the
    same weight, whatever its number of texts.
    """
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    sizes = np.array([len(x) for x in texts])
    data = np.frombuffer(b"".join(texts) or b" ", np.uint8)
    starts = np.cumsum(sizes) - sizes
    target = np.searchsorted(languages, labels) if labels else np.zeros(0, int)
    even = 1 / np.bincount(target)[target] if labels else target

    def direction() -> Direction:
        x = Direction(random.normal(0, 0.3, (3 * units, PAD + 1)).astype(np.float32), random.normal(0, units**-0.5, (3 * units, units)).astype(np.float32))
        x.inputs[:, PAD] = np.repeat([30, 0, 0], units)  # a wide-open update gate: padding leaves the state as it is
        return x

    model = LanguageModel(languages, direction(), direction(), np.zeros((len(languages), 2 * units + 1), np.float32))
    if len(languages) < 2:
        return model
    weights = [model.forward.inputs, model.forward.recurrent, model.backward.inputs, model.backward.recurrent, model.output]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        chosen = random.choice(len(texts), batch, p=even / even.sum())
        codes = _segments(data, starts[chosen], (starts + sizes)[chosen])
        for (first, second), w, g in zip(moments, weights, _gradients(model, codes, target[chosen])):
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            rate = 0.02 * min(1.0, 2 - 2 * step / (steps + 1))
            w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return model


def _gradients(model: LanguageModel, codes: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross entropy over all bytes, in the order of the model's weights."""
    n = model.forward.recurrent.shape[1]
    forward, kept_forward = model.forward.remembered(codes)
    backward, kept_backward = model.backward.remembered(codes[::-1])
    states = np.stack([np.concatenate([f, b, np.ones((1, len(target)), np.float32)]) for f, b in zip(forward, backward[::-1])])
    error = _softmax(model.output @ states)
    error[:, target, np.arange(len(target))] -= 1
    error *= ((codes != PAD) / max(1, (codes != PAD).sum())).astype(np.float32)[:, None, :]
    d_output = np.einsum("tks,tus->ku", error, states, optimize=True)
    d_states = model.output[:, : 2 * n].T @ error
    ahead = model.forward.gradients(kept_forward, list(d_states[:, :n]))
    back = model.backward.gradients(kept_backward, list(d_states[::-1, n:]))
    return [*ahead, *back, d_output]


def training_sample(docs: DataFrame, per_language: int = SAMPLE_DOCS) -> tuple[list[bytes], list[str]]:
    """Text segments and languages of about ``per_language`` distinct texts of each language.

    Texts are chosen by their hash, at a rate that follows from each language's
    number of distinct texts in ``docs(text, lang)``, and each comes once
    however many rows repeat it; at most ``SAMPLE_SEGMENTS`` segments, spread
    over the whole text, come from each.
    """
    labelled = docs.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("print"))
    counts = {r["lang"]: r["count"] for r in labelled.select("lang", "print").distinct().groupBy("lang").count().collect()}
    if not counts:
        return [], []
    rates = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    chance = F.pmod("print", F.lit(1 << 30)) / float(1 << 30)
    room = F.greatest(F.length("text") - SEGMENT, F.lit(0))
    pieces = F.transform(F.sequence(F.lit(0), F.lit(SAMPLE_SEGMENTS - 1)), lambda i: F.substring("text", (room * i / (SAMPLE_SEGMENTS - 1)).cast("int") + 1, F.lit(SEGMENT)))
    sample = labelled.where(chance < rates[F.col("lang")]).dropDuplicates(["lang", "print"]).select("lang", F.explode(F.array_distinct(pieces)).alias("piece"))
    rows = sorted((r["lang"], r["piece"].encode()[:SEGMENT]) for r in sample.collect())
    return [piece for _, piece in rows], [lang for lang, _ in rows]


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(row, lang_pred, score)`` per row of ``docs(text, ...)``.

    ``score`` is the mean probability of the predicted language over the text's
    bytes. Texts that are null or hold no letter, and all texts if the model
    knows no language, get ``und`` and score 0. ``row`` is the input row.
    """
    rows = docs.select(F.struct("*").alias("row")).select("row", F.when(F.col("row.text").rlike(r"\p{L}"), text_bytes("row.text")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            known = [x if model.languages else None for x in texts]
            pooled = model.pooled([x or b"" for x in known]) if model.languages else None
            best = [model.languages[p.argmax()] if x else UNKNOWN for x, p in zip(known, pooled)] if model.languages else [UNKNOWN] * len(texts)
            score = [min(1.0, float(p.max())) if x else 0.0 for x, p in zip(known, pooled)] if model.languages else [0.0] * len(texts)
            yield pa.record_batch([batch.column("row"), pa.array(best, pa.string()), pa.array(score, pa.float64())], ["row", "lang_pred", "score"])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the quarter that training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, by a network trained outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(*training_sample(docs.where(~is_held_out())))
    labelled = label_languages(docs.select("doc_id", "text"), model)
    return labelled.select("row.doc_id", is_held_out("row.doc_id").alias("held_out"), "lang_pred", "score")

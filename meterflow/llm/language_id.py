"""Language identification with character language models.

One interpolated Kneser-Ney model of characters is counted for each language
from all labelled texts. A text gets the language whose model needs the fewest
bits a character. A text that even its best language predicts much worse than
that language's own texts is rejected: the limit is set from the mean and the
spread of those texts' scores.

Texts are read as letters only: lower case, everything else one space between
words. An n-gram of up to four characters is packed into 64 bits, 16 for each
(characters beyond the basic plane fold into it).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import texthash as th
from meterflow.llm.decisions import version
from meterflow.llm.workspace import Workspace
from meterflow.sources.tables import read_table

ORDER = 4
DISCOUNT = 0.75
# N-grams rarer than this share of a language's text are left to the shorter ones. A language
# thus keeps at most 1 / MIN_SHARE n-grams of each order, which bounds the model for any corpus.
MIN_SHARE = 1e-6
# A text is rejected when it costs this many standard deviations more than its language's mean.
# Short texts that are half names or codes come up to 19; random letters are beyond 40. A language
# that none of the taught texts is in is mostly beyond 20 too, but one that resembles them may stay below.
SPREADS = 20.0
UNKNOWN = "und"
SPACE = 32
# Texts are turned into Python strings this many bytes at a time.
DECODED_BYTES = 1 << 16
_LETTERS: list[np.ndarray] = []


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """16-bit characters of all texts, a space between words and around each text, and each text's offset."""
    if not _LETTERS:
        kinds = ((ord(c) & 0xFFFF or 1) if unicodedata.category(c)[0] in "LM" else SPACE for c in map(chr, range(0x110000)))
        _LETTERS.append(np.fromiter(kinds, np.uint16, 0x110000))
    sizes, parts = [], [np.array([SPACE], np.uint16)]
    # Python strings and their code points take many times the memory of the result, so few exist at once.
    for start, stop in th.slices(texts, DECODED_BYTES):
        plain = [(t or "").lower() for t in texts.slice(start, stop - start).to_pylist()]
        sizes += [len(t) + 1 for t in plain]
        parts.append(_LETTERS[0][np.frombuffer((" ".join(plain) + " ").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)])
    codes = np.concatenate(parts)
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] != SPACE) | (codes[:-1] != SPACE)
    offsets = np.cumsum([0, *sizes])
    return codes[keep], np.cumsum(keep, dtype=np.int32)[offsets].astype(np.int64) - 1


def grams(codes: np.ndarray, order: int) -> np.ndarray:
    """The n-gram that ends at each character; before the first one stand spaces."""
    out = np.zeros(len(codes), dtype=np.uint64)
    for back in range(order - 1, -1, -1):
        out <<= np.uint64(16)
        out[:back] |= np.uint64(SPACE)
        out[back:] |= codes[: max(len(codes) - back, 0)]
    return out


def _tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order and how often each occurs; ``values`` is sorted in place."""
    values.sort()
    first = np.ones(len(values), dtype=bool)
    first[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(first)
    return values[starts], np.diff(starts, append=len(values))


def _slice_counts(texts: pa.Array, langs: pa.Array, order: int) -> Iterator[pa.RecordBatch]:
    codes, offsets = letters(texts)
    found = grams(codes, order)[1 : offsets[-1] + 1]
    langs = langs.dictionary_encode()
    for k, lang in enumerate(langs.dictionary.to_pylist()):
        keys, n = _tally(found[np.repeat(langs.indices.to_numpy() == k, np.diff(offsets))])
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))],
            ["lang", "gram", "n"],
        )


def _counts(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    """Counts of n-grams a language, combined within each slice of texts."""
    for batch in batches:
        for start, stop in th.slices(batch.column("text"), 4 * th.SLICE_BYTES):
            part = batch.slice(start, stop - start)
            yield from _slice_counts(part.column("text"), part.column("lang"), order)


@dataclass
class Model:
    """Sorted n-gram keys by order, with bits for each language, and the weights of contexts."""

    langs: list[str]
    keys: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]

    @staticmethod
    def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each wanted key, and whether it is there."""
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return at, keys[at] == wanted

    def cost(self, found: np.ndarray, order: int) -> np.ndarray:
        """Bits that each language needs for the last character of each n-gram."""
        at, there = self.find(self.keys[order - 1], found)
        out = self.bits[order - 1][at]
        if order == 1:
            out[~there] = self.bits[0].max(axis=0) + 1
        elif not there.all():
            rest = found[~there]
            shorter = rest & np.uint64((1 << 16 * (order - 1)) - 1)
            context, known = self.find(self.contexts[order - 1], rest >> np.uint64(16))
            out[~there] = self.cost(shorter, order - 1) + self.backoff[order - 1][context] * known[:, None]
        return out


def count_grams(labelled: DataFrame, order: int = ORDER) -> DataFrame:
    """``(lang, gram, n)`` over all texts of ``labelled(text, lang)``."""
    counts = labelled.select("text", "lang").mapInArrow(lambda batches: _counts(batches, order), "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit(space: Workspace, labelled: DataFrame, order: int = ORDER, min_share: float = MIN_SHARE) -> Model:
    """Interpolated Kneser-Ney models of every language in ``labelled(text, lang)``.

    The longest n-grams are weighted by how often they occur, shorter ones by
    how many different characters come before them. All counts are sums over
    the whole table; only n-grams above ``min_share`` come to the driver.
    """
    counts = space.write(count_grams(labelled, order), f"grams-{order}")
    tables = []
    for k in range(order, 0, -1):
        context = F.shiftrightunsigned("gram", 16)
        totals = counts.groupBy("lang", context.alias("context")).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
        shares = counts.groupBy("lang").agg(F.sum("n").alias("all"))
        weighted = (
            counts.withColumn("context", context).join(totals, ["lang", "context"]).join(shares, "lang")
            .select("lang", "gram", (F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) / F.col("total")).alias("p"), (F.col("n") / F.col("all")).alias("share"))
        )
        weights = totals.join(shares, "lang").select(
            "lang", "context", (DISCOUNT * F.col("kinds") / F.col("total")).alias("w"), (F.col("total") / F.col("all")).alias("share")
        )
        keep = F.col("share") >= min_share
        tables.append((weighted.filter(keep).drop("share").toPandas(), weights.filter(keep).drop("share").toPandas()))
        if k > 1:
            # A shorter n-gram counts once for each character seen before it.
            shorter = F.col("gram").bitwiseAND((1 << 16 * (k - 1)) - 1)
            counts = space.write(counts.groupBy("lang", shorter.alias("gram")).agg(F.count("*").alias("n")), f"grams-{k - 1}")
    return _assemble(tables[::-1])


def _assemble(tables: list) -> Model:
    langs = sorted(tables[0][0]["lang"].unique())
    place = {lang: i for i, lang in enumerate(langs)}
    model = Model(langs, [], [], [], [])
    for k, (weighted, weights) in enumerate(tables):
        contexts, row = np.unique(weights["context"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
        weight = np.ones((len(contexts), len(langs)))
        weight[row, weights["lang"].map(place)] = np.minimum(weights["w"], 1.0)
        keys, row = np.unique(weighted["gram"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
        chance = np.zeros((len(keys), len(langs)))
        chance[row, weighted["lang"].map(place)] = weighted["p"]
        if k == 0:
            chance += weight[0] / (len(keys) + 1)
        else:
            lower = np.exp2(-model.cost(keys & np.uint64((1 << 16 * k) - 1), k))
            at, known = model.find(contexts, keys >> np.uint64(16))
            chance += np.where(known[:, None], weight[at], 1.0) * lower
        model.keys.append(keys)
        model.bits.append(-np.log2(chance).astype(np.float32))
        model.contexts.append(contexts)
        model.backoff.append(-np.log2(weight).astype(np.float32))
    return model


def _judged(texts: pa.Array, model: Model | None) -> list[pa.Array]:
    """The best language of each text, its bits a character and its share of likelihood."""
    has_letter = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
    best, bits, score = np.zeros(len(texts), np.intp), np.zeros(len(texts)), np.zeros(len(texts))
    if model and has_letter.any():
        codes, offsets = letters(texts)
        cost = model.cost(grams(codes, len(model.keys))[1:], len(model.keys))
        sums = np.zeros((len(cost) + 1, cost.shape[1]))
        np.cumsum(cost, axis=0, dtype=np.float64, out=sums[1:])
        mean = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)[:, None]
        best = mean.argmin(axis=1)
        bits = mean[np.arange(len(texts)), best]
        score = 1 / np.exp2(bits[:, None] - mean).sum(axis=1)
    known = has_letter if model else np.zeros(len(texts), bool)
    langs = [model.langs[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
    return [pa.array(langs), pa.array(np.where(known, bits, 0)), pa.array(np.where(known, score, 0))]


def _scored(batches: Iterator[pa.RecordBatch], model: Model | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in th.slices(batch.column("text"), 4 * th.SLICE_BYTES // max(4, len(model.langs) if model else 0)):
            part = batch.slice(start, stop - start)
            rest = part.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, *_judged(part.column("text"), model)], [*rest.schema.names, "lang_pred", "bits", "score"]
            )


def identify(documents: DataFrame, learn: Column | None = None, spreads: float = SPREADS, min_share: float = MIN_SHARE) -> DataFrame:
    """Predict each document's language from its text and say whether to reject it.

    ``documents`` has ``doc_id``, ``text`` and ``lang``; rows where ``learn``
    holds and text and lang are not null teach the models. Returns ``doc_id``,
    ``version`` (hash of the text), ``lang_pred``, ``score`` (0 to 1, the best language's share of likelihood a
    character), ``bits`` (a character under the best model) and ``rejected``.
    Null texts and texts without letters are ``und`` with score 0 and rejected,
    as is everything when nothing can be learned. Other columns are not read.
    With a ``min_share`` of 0 the models keep every n-gram, however rare; they
    then grow with the corpus, and each task holds them in memory.
    """
    space = Workspace(documents.sparkSession, "language-id")
    learn = F.coalesce(learn if learn is not None else F.lit(True), F.lit(False)) & F.col("text").isNotNull() & F.col("lang").isNotNull()
    documents = documents.select("doc_id", F.col("text").cast("string").alias("text"), "lang", version().alias("version"), learn.alias("taught"))
    labelled = documents.filter("taught")
    model = fit(space, labelled, min_share=min_share) if labelled.take(1) else None
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, version long, taught boolean, lang_pred string, bits double, score double"
    shared = documents.sparkSession.sparkContext.broadcast(model)
    scored = documents.select("doc_id", "version", "taught", "text").mapInArrow(lambda batches: _scored(batches, shared.value), schema)
    scored = space.write(scored, "scored")
    # How well the models predict the texts that taught them.
    usual = scored.filter("taught AND lang_pred != 'und'").groupBy("lang_pred").agg(
        (F.avg("bits") + spreads * F.coalesce(F.stddev_pop("bits"), F.lit(0.0))).alias("most")
    )
    odd = (F.col("lang_pred") == UNKNOWN) | (F.col("bits") > F.coalesce("most", F.lit(float("inf"))))
    return scored.join(usual, "lang_pred", "left").select("doc_id", "version", "lang_pred", "score", "bits", odd.alias("rejected"))


def held_out(doc_id: Column) -> Column:
    """The third of documents, chosen by doc_id, that never teaches a model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    found = identify(read_table(spark, tables_dir, "documents"), F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "bits", "rejected")

"""Finding benchmark passages in training documents through a positional inverted index.

Benchmark items are cut into windows of consecutive words. Of each window only
its rarest words in the corpus are looked up: their postings (document and
position) are stored, shifted back by the word's offset in the item, and
intersected. Where the shifted lists of a window meet, the document is aligned
with the item, and its words are compared with the item's along that alignment.
Frequent words are thus never looked up by themselves, however long their lists.

Everything here is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.decisions import version
from meterflow.llm.workspace import Workspace
from meterflow.sources.tables import read_table

WINDOW = 13
# A document is contaminated when at least one word in 20 lies in benchmark windows.
SHARE = 20
_UPPER = "".join(map(chr, range(65, 91)))
_BREAKS = "".join(chr(c) for c in range(1, 128) if not chr(c).isalnum())


def words(text: Column) -> Column:
    """Runs of digits, ASCII letters and all non-ASCII characters, with A-Z in lower case; null has none."""
    plain = F.translate(text.cast("string"), _UPPER + _BREAKS, _UPPER.lower() + " " * len(_BREAKS))
    plain = F.replace(plain, F.lit("\x00"), F.lit(" "))
    return F.coalesce(F.array_remove(F.split(plain, " "), ""), F.array().cast("array<string>"))


def _anchors(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """``(item, term, at)``: the two rarest words of every window, and how many of them it takes.

    Windows with a word that no document has cannot occur and are left out.
    """
    placed = items.select("item", F.size("item_words").alias("n"), F.posexplode("item_words").alias("at", "term"))
    placed = placed.join(counts, "term", "left").withColumn("uses", F.coalesce("uses", F.lit(0)))
    span = Window.partitionBy("item").orderBy("at").rowsBetween(0, window - 1)
    near = F.sort_array(F.collect_list(F.struct("uses", "at", "term")).over(span))
    starts = placed.withColumn("near", near).filter(F.col("at") <= F.greatest(F.col("n") - window, F.lit(0)))
    starts = starts.filter("near[0].uses > 0").select("item", F.explode(F.slice("near", 1, 2)).alias("rare"))
    return starts.select("item", "rare.term", "rare.at").distinct()


def _runs(same: Column, window: Column) -> Column:
    """``array<struct<first, last>>``: places of every run of at least ``window`` true values."""
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("run"), F.array().cast("array<struct<first:int,last:int>>").alias("found"))

    def step(state: Column, equal: Column) -> Column:
        at, run = state["at"], F.when(equal, state["run"] + 1).otherwise(0)
        here = F.array(F.struct((at - run + 1).alias("first"), at.alias("last")))
        longer = F.concat(F.slice(state["found"], 1, F.greatest(F.size(state["found"]) - 1, F.lit(0))), here)
        found = F.when(run == window, F.concat(state["found"], here)).when(run > window, longer).otherwise(state["found"])
        return F.struct((at + 1).alias("at"), run.alias("run"), found.alias("found"))

    return F.aggregate(same, start, step, lambda state: state["found"])


class PositionalIndex:
    """Tokenised documents, and on demand the postings of chosen terms.

    ``documents`` holds ``(row, doc_id, version, words)``, with a row number for each
    document row so that repeated or null ids do no harm.
    """

    def __init__(self, space: Workspace, documents: DataFrame):
        self.space = space
        found = documents.select("doc_id", version().alias("version"), words(F.col("text")).alias("words"))
        self.documents = space.write(found.withColumn("row", F.monotonically_increasing_id()), "documents")

    def counts(self, terms: DataFrame) -> DataFrame:
        """``(term, uses)`` over all documents for each of ``terms(term)`` that occurs."""
        placed = self.documents.select(F.explode("words").alias("term"))
        return placed.join(terms.distinct(), "term").groupBy("term").agg(F.count("*").alias("uses"))

    def postings(self, terms: DataFrame) -> DataFrame:
        """``(term, row, position)`` of every use of ``terms(term)``."""
        placed = self.documents.select("row", F.posexplode("words").alias("position", "term"))
        return placed.join(terms.distinct(), "term")

    def phrases(self, items: DataFrame, window: int = WINDOW) -> DataFrame:
        """``(row, item, first, last)``: document words that repeat a window of an item.

        ``items`` is ``(item, item_words)``. Windows that overlap on the same
        alignment come as one span. An item of fewer words is one window.
        """
        items = self.space.write(items.filter(F.size("item_words") > 0), "items")
        terms = items.select(F.explode("item_words").alias("term"))
        anchors = self.space.write(_anchors(items, self.space.write(self.counts(terms), "counts"), window), "anchors")
        postings = self.space.write(self.postings(anchors.select("term")), "postings")
        items = items.withColumn("window", F.least(F.size("item_words"), F.lit(window)))
        lined_up = (
            postings.join(anchors, "term")
            .groupBy("row", "item", (F.col("position") - F.col("at")).alias("shift"))
            .agg(F.count("*").alias("met"))
            .join(items.select("item", "window"), "item")
            .filter(F.col("met") >= F.least("window", F.lit(2)))
        )
        lined_up = self.space.write(lined_up.select("row", "item", "shift"), "alignments")
        at = F.greatest("shift", F.lit(0))
        skipped = at - F.col("shift")
        own = F.slice("words", at + 1, F.size("item_words"))
        theirs = F.slice("item_words", skipped + 1, F.size("item_words"))
        same = F.zip_with(own, theirs, lambda one, two: F.coalesce(one == two, F.lit(False)))
        spans = self.documents.select("row", "words").join(lined_up, "row").join(items, "item").select("row", "item", at.alias("at"), F.explode(_runs(same, F.col("window"))).alias("span"))
        return spans.select("row", "item", (F.col("at") + F.col("span.first")).alias("first"), (F.col("at") + F.col("span.last")).alias("last"))

    def near(self, items: DataFrame, within: int) -> DataFrame:
        """``(row, item, first, last)``: places where all distinct words of an item stand close together.

        ``within`` is the most words such a place may span. Each place starts at
        a use of the item's rarest word; only documents that hold every word of
        the item are looked at.
        """
        listed = items.select("item", F.explode(F.array_distinct("item_words")).alias("term"))
        counts = self.counts(listed.select("term"))
        needed = listed.join(counts, "term", "left").groupBy("item").agg(
            F.min(F.struct(F.coalesce("uses", F.lit(0)), "term"))["term"].alias("rarest"), F.collect_list("term").alias("needed")
        )
        rare = self.postings(needed.select(F.col("rarest").alias("term"))).join(needed, F.col("term") == F.col("rarest"))
        at, reach = F.col("position"), F.lit(within - 1)
        low = F.greatest(at - reach, F.lit(0))
        around = rare.join(self.documents, "row").select(
            "row", "item", "needed", low.alias("low"), F.slice("words", low + 1, at - low + within).alias("around")
        )
        places = F.transform(F.sequence(F.lit(0), F.size("around") - 1), lambda i: F.struct(i.alias("from"), F.slice("around", i + 1, F.lit(within)).alias("part")))
        whole = F.filter(places, lambda p: F.size(F.array_except("needed", p["part"])) == 0)

        def reached(place: Column) -> Column:
            return F.array_max(F.transform("needed", lambda term: F.array_position(place["part"], term))) - 1

        spans = F.transform(whole, lambda p: F.struct(reached(p).alias("length"), p["from"].alias("from")))
        best = around.withColumn("best", F.array_min(spans)).filter("best IS NOT NULL")
        first = F.col("low") + F.col("best.from")
        return best.select("row", "item", first.alias("first"), (first + F.col("best.length")).cast("int").alias("last")).distinct()


def _covered(spans: Column) -> Column:
    """How many words lie in any of the sorted ``spans``."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("upto"))

    def step(state: Column, span: Column) -> Column:
        new = F.greatest(span["last"] - F.greatest(span["first"] - 1, state["upto"]), F.lit(0))
        return F.struct((state["n"] + new).alias("n"), F.greatest(state["upto"], span["last"]).alias("upto"))

    return F.aggregate(spans, start, step, lambda state: state["n"])


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, share: int = SHARE) -> DataFrame:
    """How much of each document repeats benchmark items word for word.

    Reads ``documents(doc_id, text)`` and ``benchmark(item_id, text)`` and
    returns a row a document: ``doc_id``, ``n_words``, ``n_hit`` (words inside a
    repeated window of ``window`` words), ``n_items``, ``items`` (their ids as
    sorted strings), ``contaminated`` (at least one word in ``share`` hit) and
    ``version`` (hash of the text).
    Null and empty texts have no words and are clean; such items match nothing.
    Repeated document rows are judged each, repeated item ids count once, and a
    null item id is never reported though its words count as hit.
    """
    index = PositionalIndex(Workspace(documents.sparkSession, "decontamination"), documents)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("item_words")).distinct()
    items = items.select(F.struct("item_id", F.xxhash64("item_words").alias("text")).alias("item"), "item_words")
    hits = index.phrases(items, window).groupBy("row").agg(
        _covered(F.sort_array(F.collect_set(F.struct("first", "last")))).alias("n_hit"),
        F.sort_array(F.collect_set("item.item_id")).alias("items"),
    )
    found = index.documents.select("row", "doc_id", "version", F.size("words").cast("long").alias("n_words")).join(hits, "row", "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(listed).cast("long").alias("n_items"), listed.alias("items"),
        ((n_hit > 0) & (share * n_hit >= F.col("n_words"))).alias("contaminated"), "version",
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents, with one digest of the items found in each."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated", "items")

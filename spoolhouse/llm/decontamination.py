"""Finding short benchmark items inside long documents, with built-in functions only.

An item is contained in a document that has at least a given share of the item's distinct word
shingles. Their Jaccard similarity then falls with the document's size, so no single length of
MinHash signature fits all documents. As in Zhu et al., "LSH Ensemble", the sets are partitioned by
size, and each partition's signatures are tuned to its upper bound. A signature is a set's k least
hashes.

1. An item's k exceeds the number of shingles that a containing document may lack. Such a document
   therefore has a known number of the signature's hashes. Stock phrases, which many items share,
   rank after all other shingles, so that a document with one doesn't hit all those items.
2. A document's k is chosen so that its signature reaches as far up as any item's.
3. Signatures are joined on their hashes, and pairs with enough hits are candidates.
4. Candidates are verified on the shingles' words, so no result rests on a hash. A document is cut
   into shingles once for this, even if it quotes a whole benchmark.

No contained item is missed. While the items are few enough to broadcast, only those shingles of the
corpus are shuffled that an item has too.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spoolhouse.functions.identifiers import column
from spoolhouse.llm.frames import (
    MaterializedTable,
    filter_by_keys,
    join_lookup_table,
    store,
    sanitize_text,
)
from spoolhouse.llm.shingles import (
    SHINGLE_WORDS,
    let,
    alphanumeric_words,
    shingle_hashes,
    shingle_texts,
)
from spoolhouse.sources.scratch import ScratchFolder

# A size partition's upper bound, relative to that of the partition below it.
_PARTITION_GROWTH = 1.25
# Signature hashes beyond those that a document may lack. Chance phrases rarely hit that many.
_CONFIDENT_HIT_COUNT = 2
# A shingle of more items than this is a stock phrase.
_COMMON_SHINGLE_FREQUENCY = 16


@dataclass(frozen=True)
class ContainmentSearch:
    """Searches documents for the items ``(item_id, text)`` of a benchmark.

    Words are compared without case and punctuation. A null text, or one without words, contains
    nothing and is contained in nothing. An item of fewer than ``shingle_words`` words is found only
    in documents that consist of just those words. Rows with a null id are searched like any other.
    Repeated rows give one match. Other columns are ignored, and empty tables give no matches.
    """

    min_percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self):
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must lie between 1 and 100")

    def matches(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Rows ``(id, item_id, item_shingles, shared_shingles, containment)``, one per find."""
        found = self._search(documents, benchmark).drop("key").distinct()
        return found.withColumnRenamed("id", self.id_column)

    def drop_contaminated(
        self, documents: DataFrame, benchmark: DataFrame
    ) -> DataFrame:
        """The rows that contain no item, with all their columns."""
        contaminated = store(
            self._search(documents, benchmark).select("key").distinct()
        )
        return filter_by_keys(documents, self._key(), contaminated, keep=False)

    def _key(self) -> Column:
        """Tells rows apart even where their ids are null or repeated."""
        checksum = F.xxhash64(column(self.text_column))
        return F.struct(column(self.id_column).alias("id"), checksum.alias("checksum"))

    def _search(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        text = sanitize_text(self.text_column).alias("text")
        texts = documents.select(self._key().alias("key"), text)
        items = benchmark.select(
            "item_id", sanitize_text("text").alias("text")
        ).distinct()
        with ScratchFolder(documents.sparkSession, "benchmark") as scratch:
            items = store(
                items.withColumn("item", F.xxhash64("item_id", "text")), scratch
            ).rows
            candidates = store(
                self._candidates(texts, self._signatures(items, scratch))
            ).rows
            wordings = self._wordings(items)
        suspects = store(candidates.select("key").distinct())
        suspect_texts = filter_by_keys(texts, F.col("key"), suspects, keep=True)
        return self._verify(candidates, suspect_texts, wordings)

    def _signatures(
        self, items: DataFrame, scratch: ScratchFolder
    ) -> MaterializedTable:
        """Rows ``(item, hits_needed, hash)``, one for each hash of an item's signature."""
        held = _explode_shingles(items, self._sorted_hashes(F.col("text")), "hash")
        stock = store(
            held.groupBy("hash")
            .count()
            .where(F.col("count") > _COMMON_SHINGLE_FREQUENCY),
            scratch,
        )
        size = F.col("item_shingles")
        length = F.least(
            size, self._may_lack(_partition_upper_bound(size)) + _CONFIDENT_HIT_COUNT
        )
        in_order = Window.partitionBy("item").orderBy(
            F.asc_nulls_first("count"), "hash"
        )
        signatures = (
            join_lookup_table(
                held, stock, ["hash"], spread_by=F.col("item"), how="left"
            )
            .withColumn("place", F.row_number().over(in_order))
            .where(F.col("place") <= length)
            .select(
                "item", (length - self._may_lack(size)).alias("hits_needed"), "hash"
            )
        )
        return store(signatures, scratch)

    def _candidates(self, texts: DataFrame, signatures: MaterializedTable) -> DataFrame:
        """Rows ``(key, item)`` for the pairs whose signatures share enough hashes."""
        reach = signatures.rows.agg(F.max("hash")).first()[0] or 0
        signature = let(
            self._sorted_hashes(F.col("text")), lambda own: _signature(own, reach)
        )
        probes = texts.select("key", F.explode(signature).alias("hash"))
        hits = join_lookup_table(probes, signatures, ["hash"], spread_by=F.col("key"))
        counted = hits.groupBy("key", "item", "hits_needed").count()
        return counted.where("count >= hits_needed").select("key", "item")

    def _wordings(self, items: DataFrame) -> MaterializedTable:
        """Rows ``(item_id, item, item_shingles, shingle)``, with the words of each shingle."""
        wordings = store(
            _explode_shingles(items, self._shingles(F.col("text")), "shingle")
        )
        total = wordings.rows.agg(F.sum(F.octet_length("shingle"))).first()[0]
        return wordings._replace(content_bytes=total or 0)

    def _verify(
        self, candidates: DataFrame, texts: DataFrame, wordings: MaterializedTable
    ) -> DataFrame:
        key = F.col("key")
        shared = F.col("shared_shingles")
        size = F.col("item_shingles")
        wanted = join_lookup_table(candidates, wordings, ["item"], spread_by=key)
        present = texts.select(
            "key", F.explode(self._shingles(F.col("text"))).alias("shingle")
        )
        known = wordings._replace(rows=wordings.rows.select("shingle").distinct())
        quoted = join_lookup_table(
            present, known, ["shingle"], spread_by=key, how="left_semi"
        ).distinct()
        return (
            wanted.join(quoted.hint("merge"), ["key", "shingle"], "left_semi")
            .groupBy("key", "item", "item_id", "item_shingles")
            .agg(F.count("*").alias("shared_shingles"))
            .where(100 * shared >= self.min_percent * size)
            .select(
                "key",
                "key.id",
                "item_id",
                size,
                shared,
                (shared / size).alias("containment"),
            )
        )

    def _shingles(self, text: Column) -> Column:
        return F.array_distinct(
            shingle_texts(alphanumeric_words(text), self.shingle_words)
        )

    def _sorted_hashes(self, text: Column) -> Column:
        return F.sort_array(
            F.array_distinct(
                shingle_hashes(alphanumeric_words(text), self.shingle_words)
            )
        )

    def _may_lack(self, size: Column) -> Column:
        """How many of an item's shingles may be missing from a document that contains it."""
        return F.floor(size.cast("long") * (100 - self.min_percent) / 100)


def _explode_shingles(items: DataFrame, shingles: Column, name: str) -> DataFrame:
    """One row for each of an item's shingles, with their number as ``item_shingles``."""
    listed = items.select("item_id", "item", shingles.alias(name))
    sized = listed.withColumn("item_shingles", F.size(name).cast("long"))
    return sized.select("item_id", "item", "item_shingles", F.explode(name).alias(name))


def _partition_upper_bound(size: Column) -> Column:
    """The greatest size in this size's partition."""
    partition = F.ceil(F.log(_PARTITION_GROWTH, F.greatest(size, F.lit(1))))
    return F.greatest(size, F.floor(F.pow(_PARTITION_GROWTH, partition)))


def _signature(hashes: Column, reach: int) -> Column:
    """A document's least hashes: as many as its partition needs in order to get up to ``reach``.

    That is the expected number plus three standard deviations. The rare document for which it is
    not enough keeps all its hashes.
    """
    share = min(1.0, reach / 2**64 + 0.5)
    expected = _partition_upper_bound(F.size(hashes)) * share
    length = (F.ceil(expected + 3 * F.sqrt(expected * (1 - share))) + 1).cast("int")
    return F.when(
        F.get(hashes, length - 1) >= reach, F.slice(hashes, 1, length)
    ).otherwise(hashes)

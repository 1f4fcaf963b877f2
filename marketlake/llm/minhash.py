"""Document fingerprints by one-permutation MinHash, with DataFrame operations only.

Each word shingle is hashed once; the hash's high bits choose one of ``BINS`` bins and the
smallest hash of a bin represents it.  An empty bin borrows from a full one that a hash of
its own number picks, the same for every text, so two texts borrow alike.  The low 8 bits
of each bin are packed into a hexadecimal string.  Bins agree by chance once in 256 times;
the likeness of two fingerprints is corrected for that.

Equal texts have equal fingerprints.  Null and empty texts have an empty fingerprint, which
is like another empty one and like nothing else.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.source_mix import let
from marketlake.sources.tables import read_table

WIDTH = 5
BINS = 256
PROBES = 6
ROWS_PER_RANGE = 1000
MOST_RANGES = 10_000


def _shingle_hashes(text: Column, width: int) -> Column:
    """Hashes of the shingles; a text with fewer words is one shingle."""
    hashed = F.transform(F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - width)
        return (F.when(F.size(h) >= width, F.transform(starts, lambda i: F.xxhash64(*[h[i + k] for k in range(width)])))
                .when(F.size(h) > 0, F.array(F.xxhash64(F.concat_ws(",", h.cast("array<string>"))))))

    return let(hashed, windows)


def bins(text: Column, width: int = WIDTH) -> Column:
    """The 8-bit values of a text's bins; null for a text without words."""
    shift = 64 - (BINS - 1).bit_length()
    bin_of = lambda h: F.shiftrightunsigned(h, shift).cast("int")
    first = lambda s: F.filter(s, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(s, i - 1))))
    numbers = F.sequence(F.lit(0), F.lit(BINS - 1))

    def filled(least: Column) -> Column:
        by_bin = F.map_from_arrays(F.transform(least, bin_of), F.transform(least, lambda h: h.bitwiseAND(255).cast("int")))
        slots = let(by_bin, lambda m: F.transform(numbers, lambda b: F.try_element_at(m, b)))

        def borrow(own: Column) -> Column:
            probe = lambda b, r: F.get(own, F.pmod(F.xxhash64(b, F.lit(r)), F.lit(BINS)).cast("int"))
            probed = F.transform(own, lambda v, b: F.coalesce(v, *[probe(b, r) for r in range(PROBES)]))
            # For the few bins whose probes all miss: the full bin with the least hash for this bin.
            nearest = lambda b: F.array_min(F.transform(least, lambda h: F.struct(
                F.xxhash64(b, bin_of(h)).alias("at"), h.bitwiseAND(255).cast("int").alias("v"))))["v"]
            return F.transform(probed, lambda v, b: F.when(v.isNull(), nearest(b)).otherwise(v))

        return let(slots, borrow)

    return let(F.sort_array(_shingle_hashes(text, width)), lambda s: F.when(s.isNotNull(), let(first(s), filled)))


def packed(values: Column) -> Column:
    """Bins as a hexadecimal string, two digits each."""
    digits = F.transform(values, lambda v: F.substring(F.hex(v + 256), 2, 2))
    return F.coalesce(F.lower(F.array_join(digits, "")), F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts from their bins."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x)) / BINS
    chance = 1 / 256
    estimate = F.greatest((same - chance) / (1 - chance), F.lit(0.0))
    return F.when(a.isNull() & b.isNull(), 1.0).when(a.isNull() | b.isNull(), 0.0).otherwise(estimate)


def with_next(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next ``doc_id``; the last row's next is the first.

    Rows are cut into ranges of ids of about equal size, and a range also gets a copy of the
    next range's first row, so neighbours are found within a range.  Null ids come first;
    rows with equal ids are ordered by their columns.
    """
    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    n_ranges = min(MOST_RANGES, df.count() // ROWS_PER_RANGE + 1)
    shares = [i / n_ranges for i in range(1, n_ranges)]
    cuts = df.select(F.min(key), F.percentile_approx(key, shares or [0.5], 20 * MOST_RANGES)).first()
    if cuts[0] is None:
        return df.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    # Ranges are told apart as doubles, so ids that differ only beyond 53 bits stay together.
    starts = sorted({float(c) for c in [cuts[0], *(cuts[1] if shares else [])]})
    splits = [float("-inf"), *starts[1:], float("inf")]
    keyed = df.withColumn("id_", key.cast("double"))
    ranged = (keyed.withColumn("bucket_", F.lit(0.0)) if len(splits) == 2
              else Bucketizer(splits=splits, inputCol="id_", outputCol="bucket_").transform(keyed))
    here = F.col("bucket_").cast("int")
    opens = F.element_at(F.array(*map(F.lit, starts)), here + 1) == F.col("id_")
    before = F.pmod(here - 1, F.lit(len(starts)))
    place = lambda r, extra: F.struct(r.alias("range_"), F.lit(extra).alias("extra_"))
    places = F.when(opens, F.array(place(here, False), place(before, True))).otherwise(F.array(place(here, False)))
    dealt = ranged.withColumn("place_", F.explode(places)).select(*df.columns, "place_.*")
    order = Window.partitionBy("range_").orderBy("extra_", F.col("doc_id").asc_nulls_first(), *columns)
    found = dealt.select("*", F.lead(F.struct(*columns)).over(order).alias("next_"))
    return found.where(~F.col("extra_")).select(*df.columns, *[F.col(f"next_.{c}").alias(f"next_{c}") for c in columns])


def edited_fingerprints(df: DataFrame) -> DataFrame:
    """Fingerprints of each text and of its edited form, which ends like the next text begins."""
    own = df.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("bins", bins(F.col("text")))
    pairs = with_next(own, ["text", "bins"])
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring("next_text", F.lit(1), half))
    changed = pairs.select("doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), "bins", "next_bins")
    both = changed.withColumn("edited_bins", bins(F.col("edited")))
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        packed(F.col("bins")).alias("fingerprint"), packed(F.col("edited_bins")).alias("edited_fingerprint"),
        likeness(F.col("bins"), F.col("edited_bins")).alias("near_edited"),
        likeness(F.col("bins"), F.col("next_bins")).alias("near_next"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, its edited text and their likeness."""
    return edited_fingerprints(read_table(spark, root, "documents").select("doc_id", "text"))

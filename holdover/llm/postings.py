"""Positional inverted index and phrase search over a corpus, using only built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdover.llm.corpus import (
    DOCUMENT_KEY,
    ascii_lower,
    document_key,
    stored,
    repartition_small_input,
    text_or_empty,
)
from holdover.operators.joins import duplicate_row_salt_expr, lookup
from holdover.storage.filesystem import escape_glob

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

# Sentinel term appended to every document. Its position is the document's word count.
END_TERM = ""

# Number of hash slots used to prefilter by term or document. This bounds the broadcast size.
SIEVE_SLOTS = 1 << 22

CANDIDATE_KEY = ["phrase", *DOCUMENT_KEY, "start"]


def extract_words(text: Column) -> Column:
    """Split text into words without normalising them."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """A reusable index of postings (``term``, document, ``position``) stored as Parquet.

    Each input partition writes its own index segment, so the postings are written without a shuffle.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def build(cls, docs: DataFrame, folder: str) -> "PositionalIndex":
        """Index every word of every document and write the postings to ``folder``, which must not exist yet."""
        words = F.array_append(extract_words(text_or_empty()), END_TERM).alias("words")
        tokenized = repartition_small_input(docs).select(
            F.col("doc_id").cast("long"), *document_key(), words
        )
        postings = tokenized.select(
            "doc_id", "variant", F.posexplode_outer("words").alias("position", "term")
        )
        postings.withColumn("term", ascii_lower(F.col("term"))).write.parquet(
            folder, compression="zstd"
        )
        return cls(docs.sparkSession, folder)

    def postings(self) -> DataFrame:
        reader = self.spark.read.schema(
            "doc_id long, variant long, position int, term string"
        )
        return reader.parquet(escape_glob(self.folder)).withColumn(
            "doc", document_key()[0]
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, the document key and ``n_words`` for each indexed row."""
        end_postings = self.postings().filter(F.col("term") == END_TERM)
        return end_postings.select(
            "doc_id", *DOCUMENT_KEY, F.col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find every start position where a phrase's terms occur in order, with at most ``slop`` intervening words.

        ``phrases`` must have a unique ``phrase`` id and a non-empty ``terms`` array. The result has ``phrase``,
        the document key, the word positions ``start`` and ``end`` (exclusive, for the shortest match) and
        ``gaps``, the total number of intervening words (0 for an exact match).

        The posting lists of each phrase's two rarest terms are aligned by offset and intersected first. The
        long posting lists of common terms are then shuffled only for documents that still have a candidate match.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        phrases = stored(phrases.select("phrase", "terms"), "phrases")
        terms = phrases.select("phrase", F.posexplode("terms").alias("offset", "term"))
        candidates = stored(self._intersect_rarest(terms, slop), "phrase-candidates")
        candidate_postings = _prefilter_postings(
            _prefilter_postings(self.postings(), candidates.select(*DOCUMENT_KEY)),
            terms.select("term"),
        )
        candidate_postings = stored(
            candidate_postings.select(*DOCUMENT_KEY, "position", "term"),
            "nearby-postings",
        )
        return _intersect_all(
            lookup(candidates, phrases, ["phrase"], "inner", spread_by="doc, start"),
            candidate_postings,
            slop,
        )

    def _intersect_rarest(self, terms: DataFrame, slop: int) -> DataFrame:
        term_counts = (
            _prefilter_postings(self.postings(), terms.select("term"))
            .groupBy("term")
            .count()
        )
        terms_with_counts = lookup(
            terms, stored(term_counts, "term-counts"), ["term"], spread_by="phrase"
        ).fillna(0, ["count"])
        two_rarest_expr = F.expr(
            "slice(sort_array(collect_list(struct(count, offset, term))), 1, 2) AS lists"
        )
        rarest_terms = (
            terms_with_counts.groupBy("phrase")
            .agg(two_rarest_expr)
            .filter("lists[0].count > 0")
        )
        # Overlapping phrases often share their two rarest terms, so group them to intersect each pair only once.
        term_pairs = rarest_terms.groupBy(
            F.expr("lists[0].term AS term"),
            F.expr("element_at(lists, -1).term AS partner"),
            F.expr("element_at(lists, -1).offset - lists[0].offset AS distance"),
        )
        phrase_offsets = F.expr(
            "collect_list(struct(phrase, lists[0].offset AS offset)) AS uses"
        )
        term_pairs = stored(term_pairs.agg(phrase_offsets), "term-pairs")

        partner_position_sql = f"explode(sequence(position + distance, position + distance + int(sign(distance)) * {slop:d}))"
        rarest_postings = _prefilter_postings(
            self.postings(), term_pairs.select("term")
        )
        probes = lookup(
            rarest_postings,
            term_pairs.drop("uses"),
            ["term"],
            "inner",
            spread_by=duplicate_row_salt_expr("doc, position"),
        ).selectExpr(
            *DOCUMENT_KEY,
            "term",
            "partner",
            "distance",
            "position",
            f"{partner_position_sql} AS partner_position",
        )
        partner_postings = _prefilter_postings(
            self.postings(), term_pairs.selectExpr("partner AS term")
        )
        partner_postings = partner_postings.selectExpr(
            *DOCUMENT_KEY, "term AS partner", "position AS partner_position"
        )
        pair_matches = stored(
            probes.join(partner_postings, partner_postings.columns, "left_semi"),
            "pair-postings",
        )
        return (
            lookup(
                pair_matches,
                term_pairs,
                ["term", "partner", "distance"],
                "inner",
                spread_by=duplicate_row_salt_expr("doc, position"),
            )
            .select(*DOCUMENT_KEY, "position", F.inline("uses"))
            .withColumn(
                "start",
                F.expr(
                    f"explode(sequence(position - offset - {slop:d}, position - offset))"
                ),
            )
            .filter("start >= 0")
            .select(*CANDIDATE_KEY)
            .distinct()
        )


def _prefilter_postings(postings: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Prefilter postings by key hash before any shuffle. Keeps all matches, plus possible false positives."""
    slot = F.pmod(F.xxhash64(*filter_keys.columns), F.lit(SIEVE_SLOTS)).alias("slot")
    slots = F.broadcast(filter_keys.select(slot).distinct())
    return postings.select("*", slot).join(slots, "slot", "left_semi").drop("slot")


def _intersect_all(candidates: DataFrame, postings: DataFrame, slop: int) -> DataFrame:
    join_keys = [*DOCUMENT_KEY, "position", "term"]
    term_matches = (
        candidates.withColumns({"position": F.col("start"), "term": F.col("terms")[0]})
        .join(postings, join_keys, "left_semi")
        .select(
            *CANDIDATE_KEY,
            F.size("terms").alias("n_terms"),
            F.posexplode("terms").alias("offset", "term"),
        )
        .withColumn(
            "position",
            F.expr(f"explode(sequence(start + offset, start + offset + {slop:d}))"),
        )
        .join(postings, join_keys, "left_semi")
        .groupBy(*CANDIDATE_KEY, "n_terms")
        .agg(F.expr("sort_array(collect_list(struct(offset, position))) AS found"))
    )
    # Greedily matching each term at its earliest position after the previous term gives the shortest match.
    greedy_match_sql = """aggregate(found, struct(-1 AS offset, -1 AS position),
        (last, next) -> if(next.offset = last.offset + 1 AND next.position > last.position, next, last))"""
    matches = term_matches.withColumn("last", F.expr(greedy_match_sql)).filter(
        "last.offset = n_terms - 1"
    )
    return matches.selectExpr(
        *CANDIDATE_KEY,
        "last.position + 1 AS end",
        "last.position + 1 - start - n_terms AS gaps",
    )

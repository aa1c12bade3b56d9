"""Group job titles into families using only the titles themselves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.text import tokenize
from hireloom.operators.lookup import Lookup
from hireloom.storage.scratch import materialize

# Words that indicate seniority rather than job function.
SENIORITY_WORDS = (
    "trainee",
    "graduate",
    "junior",
    "jr",
    "senior",
    "sr",
    "lead",
    "principal",
    "i",
    "ii",
    "iii",
    "iv",
)

# Punctuation that separates qualifiers from the base title. Hyphens and slashes within a word are not delimiters.
_SEGMENT_DELIMITER_PATTERN = r"""[,:;!|*()\[\]"“”–—]|\s[-/]|[-/]\s"""

# A phrase is a base title if it is the only segment in at least this share of the postings that have it as a segment.
_MIN_STANDALONE_SHARE = 0.02

# Minimum number of postings for a base title to count as frequent.
_MIN_SUPPORT = 2


def title_families(postings: DataFrame) -> DataFrame:
    """Return each distinct title with its ``family``, its posting count, and the family's title and posting counts.

    Titles are split into segments on punctuation, and seniority words are removed. A segment that also
    appears as a standalone title, such as "Data Engineer", is a base title. Each segment is matched to the
    longest frequent base title it contains, with no length limit, and the match with the most standalone
    postings becomes the family: "Senior Data Engineer - Marine (Remote)" maps to "data engineer". A one-word
    base title must match a whole segment, so "Civil Engineer" isn't grouped under "Engineer". A title with no
    match falls back to its longest segment. Matching uses phrase lookups, not pairwise title comparisons.
    """
    titles = materialize(
        postings.filter("title IS NOT NULL")
        .groupBy("title")
        .agg(F.count("*").alias("postings"))
        .withColumn("segments", _split_title_segments("title"))
    )
    segments = titles.selectExpr(
        "title",
        "postings",
        "size(segments) = 1 AS is_bare",
        "posexplode(segments) AS (segment, words)",
    )
    base_titles = materialize(
        segments.groupBy("words")
        .agg(
            F.sum("postings").alias("seen"),
            F.expr("sum(if(is_bare, postings, 0)) AS bare"),
        )
        .filter(F.col("bare") >= _MIN_STANDALONE_SHARE * F.col("seen"))
    )
    base_title_lookup = Lookup(
        base_titles.select(F.array_join("words", " ").alias("phrase"), "seen", "bare"),
        ["phrase"],
    )
    candidates = base_title_lookup.join(
        _extract_candidate_phrases(segments, base_titles).withColumn(
            "phrase", F.array_join("words", " ")
        )
    )
    # Among base titles seen only once, prefer the shortest, which is the least likely to include qualifiers.
    support_expr = f"coalesce(least(seen, {_MIN_SUPPORT}), 0)"
    ranking_expr = f"({support_expr}, if(seen < {_MIN_SUPPORT}, -1, 1) * size(words), bare, phrase)"
    assignments = materialize(
        candidates.groupBy("title", "postings", "segment")
        .agg(F.expr(f"max_by((bare, size(words), phrase), {ranking_expr}) AS name"))
        .groupBy("title", "postings")
        .agg(F.max("name")["phrase"].alias("family"))
    )
    family_totals = assignments.groupBy("family").agg(
        F.count("*").alias("family_titles"), F.sum("postings").alias("family_postings")
    )
    enriched = Lookup(materialize(family_totals), ["family"]).join(assignments)
    return enriched.select(
        "title", "family", "postings", "family_titles", "family_postings"
    )


def _split_title_segments(title: str) -> Column:
    """Split a title into tokenized segments, removing seniority words unless the title has no other words."""
    segments = F.transform(
        F.split(title, _SEGMENT_DELIMITER_PATTERN),
        lambda part: F.filter(
            tokenize(part), lambda word: ~word.isin(*SENIORITY_WORDS)
        ),
    )
    non_empty_segments = F.array_distinct(
        F.filter(segments, lambda words: F.size(words) > 0)
    )
    return F.when(F.size(non_empty_segments) > 0, non_empty_segments).otherwise(
        F.array(tokenize(title))
    )


def _extract_candidate_phrases(
    segments: DataFrame, base_titles: DataFrame
) -> DataFrame:
    """Return each title's segments, plus their n-grams that match a base title's length and two-word prefix."""
    prefixes = base_titles.filter("size(words) > 1").selectExpr(
        "words[0] || ' ' || words[1] AS opening", "size(words) AS n"
    )
    bigrams = segments.selectExpr("*", "posexplode(words) AS (start, word)").withColumn(
        "opening", F.expr("word || ' ' || get(words, start + 1)")
    )
    ngrams = (
        Lookup(prefixes.distinct(), ["opening"])
        .join(bigrams, "inner")
        .filter("n < size(words) AND start + n <= size(words)")
        .selectExpr(
            "title", "postings", "segment", "slice(words, start + 1, n) AS words"
        )
    )
    return segments.select(*ngrams.columns).union(ngrams)

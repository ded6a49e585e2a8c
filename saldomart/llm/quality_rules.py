"""Text quality rules using only built-in functions: length, repetition and language distance.

Each document is profiled with two histograms, one of character classes and one of a language's
common words. Both are compared with that language's reference profile by Jensen-Shannon distance.
Reference profiles are medians over the documents of the whole corpus, so they are robust to junk
text and large duplicate groups as long as those are a minority of their language.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldomart.llm.columns import (
    typed_literal,
    doc_id,
    index_range,
    let,
    sanitize_text,
    array_sum,
    with_columns_evaluated_once,
)
from saldomart.operators.ordering import top_n_per_group
from saldomart.storage.scratch import materialize

# A character belongs to the first class it matches, or else to a final catch-all class.
CHARACTER_CLASSES = {
    "lower": r"a-z\p{Ll}",
    "space": r"\x20\x09-\x0D",
    "uncased": r"\p{Lo}\p{Lm}\p{M}",
    "upper": r"\p{Lu}\p{Lt}",
    "stop": r".,;:",
    "digit": r"\p{N}",
    "symbol": r"#*$%&|<>",
}
_REFERENCES_TYPE = """array<struct<
    lang: string, words: array<string>,
    class_shares: array<double>, word_shares: array<double>>>"""


@dataclass(frozen=True)
class Rules:
    """Quality thresholds that a document must meet. Distances range from 0 to 1.

    Histograms of small samples deviate from the reference by chance. The distance checks are
    therefore skipped below ``min_judged_chars`` or ``min_judged_words``, and otherwise their
    thresholds allow for sampling noise. A language gets a reference profile if it is in the top
    ``max_languages`` by document count and at least ``min_reference_documents`` of its documents
    pass the base rules.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.14
    max_word_distance: float = 0.24
    min_judged_chars: int = 200
    min_judged_words: int = 100
    common_words: int = 16
    min_reference_documents: int = 10
    max_languages: int = 256


def evaluate_quality(documents: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag for each ``doc_id, text, lang`` row.

    Words are separated by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` counts the words in trigrams that occur more than once.
    ``base_failed`` flags too few words or too many repeated words. ``class_distance`` and
    ``word_distance`` are measured against ``closest_lang``, so a wrong or null ``lang`` is
    tolerated. If ``lang`` is set but has no reference profile, only the base rules apply.

    A null or empty text gets zero counts and null distances, and fails. Null ids and duplicate
    rows pass through.
    """
    texts = documents.select(doc_id(), F.col("lang").cast("string"), sanitize_text())
    common_words = _common_words(texts, rules)
    vocabulary = sorted({word for words in common_words.values() for word in words})
    profiles = materialize(_profile_texts(texts, vocabulary, rules))
    return _apply_rules(
        profiles, _build_reference_profiles(profiles, common_words, rules), rules
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between two arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return F.sqrt(F.greatest(array_sum(terms) / 2, F.lit(0.0)))


def _split_on_whitespace() -> Column:
    """Split the text on every whitespace character. The result may contain empty strings."""
    # Splitting on a single literal character is faster than splitting on a regex.
    return F.split(F.regexp_replace("text", r"[\x09-\x0D]", " "), " ")


def _common_words(texts: DataFrame, rules: Rules) -> dict[str, list[str]]:
    """Return the words with the highest document frequency in each language."""
    lang_counts = texts.filter("lang is not null").groupBy("lang").count()
    top_langs = lang_counts.orderBy(F.desc("count"), "lang").take(rules.max_languages)
    df = texts.filter(F.col("lang").isin([row.lang for row in top_langs]))
    df = df.select(
        "lang", F.explode(F.array_distinct(_split_on_whitespace())).alias("word")
    )
    counts = df.filter("word != ''").groupBy("lang", "word").count()
    top_words = top_n_per_group(
        counts, "rank", rules.common_words, [F.desc("count"), "word"], ["lang"]
    )
    return dict(
        top_words.groupBy("lang").agg(F.sort_array(F.collect_list("word"))).collect()
    )


def _profile_texts(texts: DataFrame, vocabulary: list[str], rules: Rules) -> DataFrame:
    """Compute all the metrics that the rules need in a single pass over the texts."""
    lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    df = with_columns_evaluated_once(
        texts, pieces=_split_on_whitespace(), lines=lines, chars=F.length("text")
    )
    class_counts = _count_character_classes(F.col("chars"), spaces=F.size("pieces") - 1)
    df = with_columns_evaluated_once(
        df, words=F.array_remove("pieces", ""), class_counts=class_counts
    )
    df = with_columns_evaluated_once(
        df.drop("text", "pieces"),
        windows=_hash_trigrams(F.col("words")),
        common=F.sort_array(F.filter("words", lambda word: word.isin(vocabulary))),
    )
    count_by_class = {
        name: F.col("class_counts")[index]
        for index, name in enumerate(CHARACTER_CLASSES)
    }
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.col("chars") - count_by_class["space"],
        "n_symbols": count_by_class["symbol"],
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words"), F.col("windows")),
    }
    profiles = df.select(
        "doc_id",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        "lang",
        "class_counts",
        _run_lengths(F.col("common")).alias("word_counts"),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return profiles.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | is_repetitive
    )


def _count_character_classes(chars: Column, spaces: Column) -> Column:
    """Count the characters in each class by stripping the classes from the text in turn.

    Lowercase letters and whitespace are stripped first because they make up most of any text.
    A run of digits counts once, or a few phone numbers would make a short letter look like junk.
    """

    def count_classes(text: Column, classes: list[str]) -> Column:
        if not classes:
            return F.array(F.length(text))
        pattern = F.lit(f"[{CHARACTER_CLASSES[classes[0]]}]+")

        def prepend_count(remaining: Column) -> Column:
            n_removed = F.length(text) - F.length(remaining)
            class_count = (
                F.regexp_count(text, pattern) if classes[0] == "digit" else n_removed
            )
            return F.array_prepend(count_classes(remaining, classes[1:]), class_count)

        return let(F.regexp_replace(text, pattern, F.lit("")), prepend_count)

    return let(
        F.regexp_replace("text", "[{lower}{space}]+".format_map(CHARACTER_CLASSES), ""),
        lambda remaining: F.concat(
            F.array(chars - F.length(remaining) - spaces, spaces),
            count_classes(remaining, list(CHARACTER_CLASSES)[2:]),
        ),
    )


def _hash_trigrams(words: Column) -> Column:
    """Return a sorted array of word trigram keys: hash in the high 32 bits, start in the low."""

    def trigram_key(start: Column) -> Column:
        hashed = F.hash(words[start], words[start + 1], words[start + 2]).cast("long")
        return F.shiftleft(hashed, 32).bitwiseOR(start)

    return F.sort_array(F.transform(index_range(0, F.size(words) - 2), trigram_key))


def _count_repeated_words(words: Column, trigram_keys: Column) -> Column:
    """Count the words in repeated trigrams. Only trigrams sharing a hash are compared as text."""

    def decode_trigram(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        text = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(text.alias("text"), start.alias("start"))

    def word_positions(trigram: Column) -> Column:
        return F.sequence(trigram["start"], trigram["start"] + 2)

    candidates = _find_adjacent_duplicates(
        trigram_keys, lambda key: F.shiftright(key, 32)
    )
    repeated = let(
        F.sort_array(F.transform(candidates, decode_trigram)),
        lambda trigrams: _find_adjacent_duplicates(
            trigrams, lambda trigram: trigram["text"]
        ),
    )
    return F.size(F.array_distinct(F.flatten(F.transform(repeated, word_positions))))


def _find_adjacent_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    def is_duplicate(item: Column, index: Column) -> Column:
        return key(item).isin(
            key(F.get(items, index - 1)), key(F.get(items, index + 1))
        )

    return F.filter(items, is_duplicate)


def _run_lengths(words: Column) -> Column:
    """Return a map from each word in a sorted array to its count."""

    def to_count_map(ends: Column) -> Column:
        starts = F.slice(F.array_prepend(ends, 0), 1, F.size(ends))
        lengths = F.zip_with(starts, ends, lambda start, end: end - start)
        return F.map_from_arrays(F.transform(ends, lambda end: words[end - 1]), lengths)

    positions = index_range(1, F.size(words) + 1)
    return let(
        F.filter(positions, lambda end: ~words[end - 1].eqNullSafe(F.get(words, end))),
        to_count_map,
    )


def _class_distribution() -> Column:
    counts = F.col("class_counts")
    return let(
        array_sum(counts),
        lambda total: F.transform(counts, lambda count: count / total),
    )


def _word_distribution(words: Column) -> Column:
    """Return the relative frequency of each given word, followed by that of all other words."""
    counts = F.transform(
        words, lambda word: F.coalesce(F.col("word_counts")[word], F.lit(0))
    )
    counts = let(
        counts, lambda bins: F.concat(bins, F.array(F.col("n_words") - array_sum(bins)))
    )
    return F.transform(counts, lambda count: count / F.col("n_words"))


def _build_reference_profiles(
    profiles: DataFrame, common_words: dict[str, list[str]], rules: Rules
) -> list[dict]:
    """Return each language's common words and the per-bin medians of its two histograms."""
    lang_words = typed_literal(common_words, "map<string, array<string>>")[
        F.col("lang")
    ]
    share_counts = (
        profiles.filter(
            ~F.col("base_failed") & (F.col("n_words") > 0) & lang_words.isNotNull()
        )
        .select(
            "lang",
            F.posexplode(
                F.concat(_class_distribution(), _word_distribution(lang_words))
            ),
        )
        # Round shares to the nearest 0.0001 so that the exact median uses bounded memory.
        .groupBy("lang", "pos", (F.rint(F.col("col") * 1e4) / 1e4).alias("share"))
        .count()
    )
    medians = share_counts.groupBy("lang", "pos").agg(
        F.percentile("share", 0.5, F.col("count")).alias("share"),
        F.sum("count").alias("documents"),
    )
    histograms = (
        medians.filter(F.col("documents") >= rules.min_reference_documents)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "share")))["share"])
    )
    n_classes = len(CHARACTER_CLASSES) + 1
    return [
        {
            "lang": lang,
            "words": common_words[lang],
            "class_shares": _normalised(histogram[:n_classes]),
            "word_shares": _normalised(histogram[n_classes:]),
        }
        for lang, histogram in sorted(histograms.collect())
    ]


def _normalised(shares: list[float]) -> list[float]:
    return [share / (sum(shares) or 1) for share in shares]


def _apply_rules(
    profiles: DataFrame, references: list[dict], rules: Rules
) -> DataFrame:
    n_chars = array_sum(F.col("class_counts"))
    n_words = F.col("n_words")

    def adjust_threshold(max_distance: float, bins: int) -> Column:
        # A sample of n draws from the reference diverges by about 0.2 * bins / n. The characters
        # of a word are strongly correlated, so each word counts as one draw.
        return F.sqrt(max_distance**2 + 0.2 * bins / n_words)

    def compare_to_reference(reference: Column) -> Column:
        distances = F.array(
            jensen_shannon_distance(_class_distribution(), reference["class_shares"]),
            jensen_shannon_distance(
                _word_distribution(reference["words"]), reference["word_shares"]
            ),
        )
        return let(
            distances, lambda pair: build_result(reference["lang"], pair[0], pair[1])
        )

    def build_result(
        lang: Column, class_distance: Column, word_distance: Column
    ) -> Column:
        class_threshold = adjust_threshold(
            rules.max_class_distance, len(CHARACTER_CLASSES)
        )
        word_threshold = adjust_threshold(rules.max_word_distance, rules.common_words)
        is_class_outlier = (n_chars >= rules.min_judged_chars) & (
            class_distance > class_threshold
        )
        is_word_outlier = (n_words >= rules.min_judged_words) & (
            word_distance > word_threshold
        )
        return F.struct(
            (is_class_outlier | is_word_outlier).alias("diverges"),
            (class_distance + word_distance).alias("distance"),
            lang.alias("closest_lang"),
            class_distance.alias("class_distance"),
            word_distance.alias("word_distance"),
        )

    comparisons = F.transform(
        typed_literal(references, _REFERENCES_TYPE), compare_to_reference
    )
    scored = with_columns_evaluated_once(
        profiles, closest=F.when(n_words > 0, F.array_min(comparisons))
    )
    distance_rules_apply = F.isnull("lang") | F.col("lang").isin(
        [ref["lang"] for ref in references]
    )
    diverges = distance_rules_apply & F.coalesce("closest.diverges", F.lit(False))
    return scored.select(
        *profiles.drop("lang", "class_counts", "word_counts").columns,
        (~F.col("base_failed") & ~diverges).alias("kept"),
        "closest.closest_lang",
        "closest.class_distance",
        "closest.word_distance",
    )

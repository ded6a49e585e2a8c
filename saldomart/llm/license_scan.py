"""Finding license notices through a positional index of rare words, on built-in functions alone.

One pass over the corpus gives every word of the notices its inverse document frequency (IDF). The
index lists where each notice has the rarer half of its words. A second pass looks up, per notice,
the file's highest-IDF words among those. Each posting implies where the notice would begin, and
where two agree, the words around that place are checked for the notice's key phrases and scored.

The index grows with the notices, not with the corpus, so it is part of the plan. The second pass
has no shuffle.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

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
from saldomart.llm.license_notices import BASE_PHRASES, NOTICES, Notice

# All of ASCII but digits and lower-case letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_INDEX_TYPE = """array<struct<
    label: string, length: int, key_phrases: array<string>, rare_words: array<string>,
    postings: map<string, array<int>>, weights: array<struct<word: string, weight: double>>>>"""


@dataclass(frozen=True)
class Settings:
    """How many words are looked up per notice, and how far a file's wording may depart from it.

    ``slack`` is the number of words that may be inserted or left out, and ``min_score`` the share
    of a notice's IDF weight that must be present.
    """

    notices: Sequence[Notice] = NOTICES
    probes: int = 6
    slack: int = 4
    min_score: float = 0.7


def scan_licenses(documents: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``doc_id, n_words, phrases, notices`` for every row.

    ``phrases`` lists ``start, label`` for every place where a base phrase stands, and ``notices``
    ``start, label, score`` for every notice found. Both are sorted, and starts count words from 0.
    Only A-Z are lower-cased, and all other ASCII but digits separates words. A null or empty text
    has no words and empty lists. Null ids and repeated rows pass through.
    """
    lowered = F.translate(sanitize_text(), ascii_uppercase, ascii_lowercase)
    split = F.array_remove(F.split(lowered, _SEPARATORS), "")
    files = with_columns_evaluated_once(
        documents.select(doc_id(), "text"), words=split
    ).drop("text")
    index = _build_index(settings.notices, _compute_idf(files, settings.notices))

    words = F.col("words")
    sought = {word for entry in index for word in entry["rare_words"]}
    sought |= {phrase.split()[0] for phrase in BASE_PHRASES}
    hits = F.filter(
        index_range(0, F.size(words)), lambda place: words[place].isin(sorted(sought))
    )
    present = F.array_distinct(F.transform("hits", lambda place: words[place]))
    files = with_columns_evaluated_once(
        with_columns_evaluated_once(files, hits=hits), present=present
    )

    found = F.transform(
        typed_literal(index, _INDEX_TYPE), lambda entry: _match_notice(entry, settings)
    )
    notices = F.when(
        F.size("hits") > 1, F.array_distinct(F.flatten(F.array_compact(found)))
    )
    return files.select(
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        _find_base_phrases().alias("phrases"),
        F.sort_array(F.coalesce(notices, F.array())).alias("notices"),
    )


def _tokenize(text: str) -> list[str]:
    lowered = text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return [word for word in re.split(_SEPARATORS, lowered) if word]


def _compute_idf(files: DataFrame, notices: Sequence[Notice]) -> dict[str, float]:
    vocabulary = sorted({word for notice in notices for word in _tokenize(notice.text)})
    used = F.array_distinct(F.filter("words", lambda word: word.isin(vocabulary)))
    # Every file also reports the empty word, whose count is the number of files.
    uses = files.select(F.explode(F.array_append(used, "")).alias("word"))
    counts = dict(uses.groupBy("word").count().collect())
    file_count = counts.get("", 0)
    return {
        word: 1 + math.log((1 + file_count) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def _build_index(notices: Sequence[Notice], idf: dict[str, float]) -> list[dict]:
    index = []
    for notice in notices:
        words = _tokenize(notice.text)
        rarest_first = sorted(set(words), key=lambda word: (-idf[word], word))
        if len(rarest_first) < 2:
            raise ValueError(f"A notice needs two different words: {notice.text!r}")
        rare_words = rarest_first[: len(rarest_first) // 2 + 1]
        weight = sum(idf[word] for word in rarest_first)
        entry = {
            "label": notice.label,
            "length": len(words),
            "key_phrases": [
                f" {' '.join(_tokenize(phrase))} " for phrase in notice.key_phrases
            ],
            "rare_words": rare_words,
            "postings": {
                rare: [place for place, word in enumerate(words) if word == rare]
                for rare in rare_words
            },
            "weights": [
                {"word": f" {own} ", "weight": idf[own] / weight}
                for own in rarest_first
            ],
        }
        index.append(entry)
    return index


def _match_notice(entry: Column, settings: Settings) -> Column:
    """Where a file holds one notice of the index; null if it lacks the words to look up."""

    def look_up(probes: Column) -> Column:
        starts = let(
            _candidate_starts(entry, probes),
            lambda own: _filter_clustered_starts(own, settings.slack),
        )
        verified = F.transform(
            starts, lambda start: _score_candidate(entry, start, settings.slack)
        )
        good = F.filter(verified, lambda match: match["score"] >= settings.min_score)
        return F.when(F.size(probes) > 1, good)

    in_file = F.filter(
        entry["rare_words"], lambda word: F.array_contains("present", word)
    )
    return let(F.slice(in_file, 1, settings.probes), look_up)


def _candidate_starts(entry: Column, probes: Column) -> Column:
    """For each place of a probe in the file and each of its postings, the difference; sorted."""
    words = F.col("words")

    def starts(place: Column) -> Column:
        return F.transform(
            entry["postings"][words[place]], lambda offset: place - offset
        )

    places = F.filter("hits", lambda place: F.array_contains(probes, words[place]))
    return F.sort_array(F.flatten(F.transform(places, starts)))


def _filter_clustered_starts(starts: Column, slack: int) -> Column:
    return F.array_distinct(
        F.filter(starts, lambda own, at: F.get(starts, at + 1) - own <= slack)
    )


def _score_candidate(entry: Column, start: Column, slack: int) -> Column:
    """``start, label, score``; the score is null if a key phrase is missing."""
    words = F.col("words")

    def score(passage: Column) -> Column:
        present = F.filter(
            entry["weights"], lambda weighted: passage.contains(weighted["word"])
        )
        complete = F.forall(
            entry["key_phrases"], lambda phrase: passage.contains(phrase)
        )
        return F.when(complete, F.round(array_sum(present["weight"]), 6))

    first = start - slack
    stop = start + entry["length"] + slack
    around = index_range(F.greatest(first, F.lit(0)), F.least(stop, F.size(words)))
    nearby = F.transform(around, lambda place: words[place])
    passage = F.concat_ws(" ", F.lit(""), nearby, F.lit(""))
    return F.struct(
        F.greatest(start, F.lit(0)).alias("start"),
        entry["label"].alias("label"),
        let(passage, score).alias("score"),
    )


def _find_base_phrases() -> Column:
    words = F.col("words")

    def places(phrase: str, label: str) -> Column:
        def stands_at(start: Column) -> Column:
            following = (
                F.get(words, start + step) for step in range(len(phrase.split()))
            )
            return F.concat_ws(" ", *following) == phrase

        return F.transform(
            F.filter("hits", stands_at),
            lambda start: F.struct(start.alias("start"), F.lit(label).alias("label")),
        )

    return F.sort_array(
        F.concat(*(places(*labelled) for labelled in BASE_PHRASES.items()))
    )

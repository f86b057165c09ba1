"""Lexicon and regex labeling functions for toxicity, and mining of additional lexicons from labelled texts."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doseledger.llm.batches import byte_sizes, chunk_by_size
from doseledger.llm.words import count_words, count_words_and_stems, prefix_stems
from doseledger.operators.joins import skew_join
from doseledger.session import stage

# Common abusive words by category and language. A trailing asterisk marks a stem of three, four or six letters.
LEXICONS = {
    "insults": "clown cretin dimwit dumbass fool halfwit idiot idiots imbecile jerk loser losers moron morons".split(),
    "contempt": "brainless despicable disgusting dumb pathetic repulsive stupid ugly useless vile worthless".split(),
    "dehumanising": "filth garbage maggot parasite scum scumbag subhuman trash vermin".split(),
    "profanity": "arsehole asshole bastard bitch bullshit cunt dickhead fuck fuck* shit shit* wanker".split(),
    "german": "abschaum arschloch depp drecksau dummkopf hurensohn trottel vollidiot wichser".split(),
    "french": "abruti connard connasse crétin enculé imbécile ordure salaud salope".split(),
    "spanish": "cabrón escoria estúpida estúpido gilipollas idiota imbécil pendejo".split(),
}

# RE2 patterns for abuse that single-word matching cannot detect.
PATTERNS = {
    "threats": r"(?i)\bi(?:'ll| will|'m going to| am going to) (?:kill|hurt|beat|destroy) you\b|\bkill yourself\b",
    "dismissals": r"(?i)\b(?:shut up|go to hell|drop dead|i hate you|nobody (?:likes|wants|needs) you)\b",
    "masked profanity": r"(?i)\b(?:f[*#@]{1,3}c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
}

_MAX_LABELING_FUNCTIONS = 20
_NUM_MINED_LEXICONS = 6
_TOP_TERMS_PER_TEXT = 3
_MAX_OCCURRENCES_PER_TEXT = 4
_TYPICAL_WORD_COUNT = 300


@dataclass(frozen=True)
class LabelingFunctions:
    """A lexicon fires if its terms make up at least ``least_share`` of a text's words; a pattern fires on any match.

    Each entry in ``densities`` fires if matches across all lexicons reach its minimum count and fraction. At most 20
    labeling functions are allowed, which bounds the number of distinct vote patterns.
    """

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)
    densities: Sequence[tuple[int, float]] = ((2, 0.004), (3, 0.01))
    least_share: float = 0.0005

    def __post_init__(self):
        if len(self.names) > _MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"at most {_MAX_LABELING_FUNCTIONS} voters are supported; join some of the lexicons"
            )

    @property
    def names(self) -> list[str]:
        return [
            *self.lexicons,
            *self.patterns,
            *[f"{count} words and {share:.1%}" for count, share in self.densities],
        ]

    def ballots(self, texts: pa.Array) -> np.ndarray:
        """Return each text's votes as a bitmask, with one bit per labeling function."""
        words = count_words(texts)
        lexicon_masks = np.zeros(len(words.terms), np.int32)
        for forms in [words.terms, *prefix_stems(words.terms)]:
            for bit, terms in enumerate(self.lexicons.values()):
                lexicon_masks[
                    np.asarray(pc.is_in(forms, pa.array(terms, pa.string())))
                ] |= (1 << bit)
        hits = np.flatnonzero(lexicon_masks[words.term])
        rows = words.row[hits]
        counts = words.count[hits]
        hit_masks = lexicon_masks[words.term[hits]]

        def meets_threshold(
            hit_counts: np.ndarray, min_count: int, min_share: float
        ) -> np.ndarray:
            return np.bincount(rows, hit_counts, minlength=len(texts)) >= np.maximum(
                min_count, min_share * words.lengths
            )

        votes = [
            meets_threshold(counts * (hit_masks >> bit & 1), 1, self.least_share)
            for bit in range(len(self.lexicons))
        ]
        votes += [
            np.asarray(pc.match_substring_regex(texts, pattern))
            for pattern in self.patterns.values()
        ]
        votes += [
            meets_threshold(counts, min_count, min_share)
            for min_count, min_share in self.densities
        ]
        return sum(fired.astype(np.int32) << bit for bit, fired in enumerate(votes))

    def votes(self, vote_masks: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a 0/1 matrix with one column per labeling function."""
        return (vote_masks[:, None] >> np.arange(len(self.names)) & 1).astype(np.int8)


def mine_lexicons(labelled: DataFrame) -> dict[str, list[str]]:
    """Mine corpus-specific lexicons of abusive terms from all rows of ``labelled`` (``text``, ``toxic``).

    A word or stem is a candidate if nearly all its occurrences are in toxic texts. Occurrences are capped per text,
    and long texts are down-weighted because they contain many rare words by chance. Harmless words from a duplicated
    toxic text can still be candidates, so a term must also rank among the top terms of at least two toxic texts.
    All such terms are kept, which gives at most three terms for every two toxic texts.
    """
    base_rate = labelled.agg(F.avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        return {}
    term_counts = labelled.mapInArrow(
        _count_term_occurrences, "term string, uses int, toxic int"
    ).groupBy("term")
    term_counts = term_counts.agg(
        F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic")
    )
    precision = F.col("toxic") / (F.col("uses") + _TYPICAL_WORD_COUNT)
    candidates = term_counts.filter(precision >= (3 + base_rate) / 4)
    candidates = stage(
        candidates.select("term", (-F.col("toxic") * precision**4).alias("rank")),
        "candidate-terms",
    )

    toxic_df = labelled.filter("toxic = 1").select(
        F.monotonically_increasing_id().alias("text_id"), "text"
    )
    forms = skew_join(
        toxic_df.mapInArrow(
            _extract_word_forms, "text_id long, word long, term string"
        ),
        candidates,
        "term",
    )
    top_terms = (
        _select_top_terms(forms)
        .groupBy("rank", "term")
        .count()
        .filter("count >= 2")
        .toArrow()
    )
    terms = top_terms.sort_by([("rank", "ascending"), ("term", "ascending")])[
        "term"
    ].to_pylist()
    return {
        f"mined {i + 1}": terms[i::_NUM_MINED_LEXICONS]
        for i in range(min(_NUM_MINED_LEXICONS, len(terms)))
    }


def _count_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield length-weighted total and toxic term counts, scaled by ``_TYPICAL_WORD_COUNT`` so all sums are integers."""
    for batch in batches:
        for chunk in chunk_by_size(byte_sizes(batch["text"]), 2**21):
            counts = count_words_and_stems(batch["text"][chunk])
            weighted = (
                counts.count
                * _TYPICAL_WORD_COUNT**2
                // np.maximum(counts.lengths, _TYPICAL_WORD_COUNT)[counts.row]
            )
            weighted = np.minimum(
                weighted, _MAX_OCCURRENCES_PER_TEXT * _TYPICAL_WORD_COUNT
            )
            weighted_toxic = weighted * batch["toxic"][chunk].to_numpy()[counts.row]
            sums = [
                np.bincount(counts.term, w, len(counts.terms)).astype(np.int32)
                for w in (weighted, weighted_toxic)
            ]
            yield pa.record_batch([counts.terms, *sums], ["term", "uses", "toxic"])


def _extract_word_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct words and their stems. Within a text, all forms of a word share one ``word`` id."""
    for batch in batches:
        for chunk in chunk_by_size(byte_sizes(batch["text"]), 2**21):
            words = count_words(batch["text"][chunk])
            text_ids = batch["text_id"][chunk].take(words.row)
            word_ids = pa.array(words.term, pa.int64())
            for forms in [words.terms, *prefix_stems(words.terms)]:
                yield pa.record_batch(
                    {
                        "text_id": text_ids,
                        "word": word_ids,
                        "term": forms.take(word_ids),
                    }
                ).drop_null()


def _select_top_terms(forms: DataFrame) -> DataFrame:
    """Return the top-ranked terms of each text, using the best form of each word. A lower ``rank`` is better."""
    best_forms = forms.groupBy("text_id", "word").agg(
        F.min(F.struct("rank", "term")).alias("form")
    )
    distinct_terms = best_forms.select("text_id", "form.*").distinct()
    row_number = F.row_number().over(
        Window.partitionBy("text_id").orderBy("rank", "term")
    )
    return distinct_terms.withColumn("place", row_number).filter(
        F.col("place") <= _TOP_TERMS_PER_TEXT
    )

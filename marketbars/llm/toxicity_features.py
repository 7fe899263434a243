"""Vectorised extraction of dense toxicity features from a batch of texts.

Tokens are dictionary-encoded, so word-level properties are computed once per distinct spelling in
the batch.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Common English insults and profanity. Other languages and other words are learnt from labels.
ABUSIVE_WORDS = (
    "asshole bastard bitch bullshit clown coward crap creep cretin disgusting dumb dumbass fool "
    "freak fuck fucking garbage idiot idiotic idiots imbecile jerk liar loser losers moron morons "
    "pathetic scum scumbag shit stupid trash ugly useless vile worthless"
).split()

# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your yours yourself you're u ur du dich dir dein deine tu toi vous votre tú usted vosotros"
).split()

# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_MAP = dict(zip("013457@$!", "oieastasi"))

# Each threshold yields features that count the lexicon terms with at least that strength.
STRENGTH_THRESHOLDS = (0.3, 0.45, 0.6, 0.75, 0.9)
STEM_LENGTHS = (3, 4, 5, 6, 7)
PROXIMITY_WINDOW_WORDS = 4
# Burst is the maximum term count in a sliding window of this size, so long texts do not dilute it.
BURST_WINDOW_WORDS = 200

FEATURE_NAMES = (
    "log_words",
    "abuse_density",
    *(
        f"{metric}_from_{threshold}"
        for threshold in STRENGTH_THRESHOLDS
        for metric in ("density", "burst")
    ),
    "strongest_term",
    "second_person_density",
    "aimed_density",
    "closest_aim",
    "capital_rate",
    "shouted_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "disguised_abuse_density",
)

_STRIP_CHARS = string.punctuation.replace("@", "").replace("$", "") + "¡¿«»“”‘’…"
_OBFUSCATION_PATTERN = r"\pL[013457@$!*#]+\pL|^[$@]\pL+$|^(\pL[._*-]){2,}\pL"


@dataclass(frozen=True)
class Lexicon:
    """Terms (whole words, or stems ending in ``*``), each with a strength from 0 to 1."""

    terms: pa.Array
    strengths: np.ndarray


class Tokens:
    """Whitespace tokens of a batch, each mapped to its text, raw spelling and normalised word."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.utf8_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(token_lists.flatten()), 0)
        encoded = token_lists.flatten().filter(is_word).dictionary_encode()
        self.text_of = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        self.spelling_of = encoded.indices.to_numpy()
        self.spellings = encoded.dictionary
        words = pc.utf8_trim(
            pc.utf8_lower(self.spellings), _STRIP_CHARS
        ).dictionary_encode()
        self.word_of = words.indices.to_numpy()[self.spelling_of]
        self.words = words.dictionary


def extract_terms(words: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield ``(word indices, terms)`` for the whole words, then for the stems of each length."""
    lengths = pc.utf8_length(words).to_numpy()
    yield np.arange(len(words)), words
    for length in STEM_LENGTHS:
        word_idx = np.flatnonzero(lengths > length)
        stems = pc.utf8_slice_codeunits(words.take(word_idx), 0, length)
        yield word_idx, pc.utf8_replace_slice(stems, length, length, "*")


def compute_dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row per text, in `FEATURE_NAMES` order. Texts without words get all zeros."""
    tokens, n = Tokens(texts), len(texts)
    n_words = np.bincount(tokens.text_of, minlength=n)

    def compute_density(selection: np.ndarray) -> np.ndarray:
        return np.bincount(tokens.text_of[selection], minlength=n) / np.maximum(
            n_words, 1
        )

    def max_per_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        result = np.zeros(n)
        np.maximum.at(result, tokens.text_of[positions], values)
        return result

    def compute_burst(positions: np.ndarray) -> np.ndarray:
        padded = positions + BURST_WINDOW_WORDS * tokens.text_of[positions]
        return max_per_text(
            positions,
            np.searchsorted(padded, padded + BURST_WINDOW_WORDS)
            - np.arange(len(padded)),
        )

    def sum_per_text(spelling_values: pa.Array) -> np.ndarray:
        return np.bincount(
            tokens.text_of, np.asarray(spelling_values)[tokens.spelling_of], n
        )

    is_obfuscated, is_obfuscated_abuse = _detect_obfuscation(tokens.words)
    is_abuse = _is_in(tokens.words, ABUSIVE_WORDS) | is_obfuscated_abuse
    strength = np.maximum(_lookup_strengths(tokens.words, lexicon), is_abuse)[
        tokens.word_of
    ]
    hits = np.flatnonzero(strength >= STRENGTH_THRESHOLDS[0])
    second_person_positions = np.flatnonzero(
        _is_in(tokens.words, SECOND_PERSON_WORDS)[tokens.word_of]
    )
    distance = _distance_to_nearest(hits, second_person_positions, tokens.text_of)
    hits_by_threshold = [
        hits[strength[hits] >= threshold] for threshold in STRENGTH_THRESHOLDS
    ]
    n_chars = np.maximum(sum_per_text(pc.utf8_length(tokens.spellings)), 1)
    return np.column_stack(
        [
            np.log1p(n_words),
            compute_density(is_abuse[tokens.word_of]),
            *(
                metric(positions)
                for positions in hits_by_threshold
                for metric in (compute_density, compute_burst)
            ),
            max_per_text(hits, strength[hits]),
            compute_density(second_person_positions),
            compute_density(hits[distance <= PROXIMITY_WINDOW_WORDS]),
            max_per_text(hits, 1 / np.maximum(distance, 1)),
            sum_per_text(pc.count_substring_regex(tokens.spellings, r"\p{Lu}"))
            / n_chars,
            sum_per_text(pc.utf8_is_upper(tokens.spellings)) / np.maximum(n_words, 1),
            sum_per_text(pc.count_substring_regex(tokens.spellings, r"\pP")) / n_chars,
            sum_per_text(pc.count_substring(tokens.spellings, "!")) / n_chars,
            compute_density(is_obfuscated[tokens.word_of]),
            compute_density(is_obfuscated_abuse[tokens.word_of]),
        ]
    )


def _is_in(words: pa.Array, word_list: list[str]) -> np.ndarray:
    return np.asarray(pc.is_in(words, pa.array(word_list, words.type)))


def _lookup_strengths(words: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return the maximum strength among each word's matching terms, or 0 if none match."""
    word_idx, terms = zip(*extract_terms(words))
    lexicon_idx = (
        pc.index_in(pa.concat_arrays(terms), lexicon.terms).fill_null(-1).to_numpy()
    )
    strengths = np.zeros(len(words))
    in_lexicon = lexicon_idx >= 0
    np.maximum.at(
        strengths,
        np.concatenate(word_idx)[in_lexicon],
        lexicon.strengths[lexicon_idx[in_lexicon]],
    )
    return strengths


def _detect_obfuscation(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the obfuscated words and of those that are abusive once deobfuscated."""
    is_obfuscated = np.asarray(pc.match_substring_regex(words, _OBFUSCATION_PATTERN))
    deobfuscated = pc.replace_substring_regex(
        words.filter(is_obfuscated), r"[._*-]", ""
    )
    for symbol, letter in LEETSPEAK_MAP.items():
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    is_obfuscated_abuse = np.zeros(len(words), bool)
    is_obfuscated_abuse[is_obfuscated] = _is_in(deobfuscated, ABUSIVE_WORDS)
    return is_obfuscated, is_obfuscated_abuse


def _distance_to_nearest(
    positions: np.ndarray, targets: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return each position's distance in words to the nearest target in its text, or infinity."""
    distance = np.full(len(positions), np.inf)
    if len(targets):
        next_idx = np.searchsorted(targets, positions)
        for neighbour_idx in (next_idx - 1, next_idx):
            target = targets[np.clip(neighbour_idx, 0, len(targets) - 1)]
            gap = np.where(
                text_ids[target] == text_ids[positions],
                np.abs(target - positions),
                np.inf,
            )
            distance = np.minimum(distance, gap)
    return distance

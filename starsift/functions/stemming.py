"""The English Snowball (Porter2) stemmer as a column expression.

The published algorithm is implemented as a chain of regex replacements so that it runs in the
JVM. Each step marks its longest matching suffix with a leading hyphen, removes the marker if
the suffix is outside the step's region, and replaces any suffix still marked. ``Y`` denotes a
``y`` that acts as a consonant.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, lit, regexp_replace, when

from starsift.functions.expressions import dictionary

Rewrite = tuple[str, str]

# The algorithm's exceptional forms.
_IRREGULAR = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
_INVARIANT = "sky news howe atlas cosmos bias andes".split()
_INVARIANT_AFTER_STEP_1A = (
    "inning outing canning herring earring proceed exceed succeed".split()
)

# Suffix replacements for steps 2 to 4 of the algorithm.
_STEP_2 = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer|ization": "ize",
    "ational|ation|ator": "ate",
    "alism|aliti|alli": "al",
    "fulness|fulli": "ful",
    "ousli|ousness": "ous",
    "iveness|iviti": "ive",
    "biliti|bli": "ble",
    "(?<=l-?)ogi": "og",
    "lessli": "less",
    "(?<=[cdeghkmnrt]-?)li": "",
}
_STEP_3 = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate|iciti|ical": "ic",
    "ful|ness": "",
}
_STEP_4 = {
    "al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|ism|ate|iti|ous|ive|ize|(?<=[st]-?)ion": ""
}

_VOWEL = "[aeiouy]"
_CONSONANT = "[^aeiouy-]"
_TO_FIRST_VOWEL = f"{_CONSONANT}*+{_VOWEL}"
_SYLLABLE = f"{_CONSONANT}*+{_VOWEL}++{_CONSONANT}"
_TO_REGION_1 = f"(?>gener|commun|ars-?e-?n|{_SYLLABLE})"
_TO_REGION_2 = _TO_REGION_1 + _SYLLABLE
_SHORT_SYLLABLE = f"{_CONSONANT}{_VOWEL}[^aeiouywxY-]|^{_VOWEL}{_CONSONANT}"


def _build_marking_rules(suffixes: str, region_prefix: str) -> list[Rewrite]:
    return [(f"(?:{suffixes})$", "-$0"), (f"^(?!{region_prefix}.*-)(.*)-", "$1")]


def _build_replacement_rules(replacements: Mapping[str, str]) -> list[Rewrite]:
    return [
        (f"-(?:{suffixes})$", replacement)
        for suffixes, replacement in replacements.items()
    ]


_REWRITES: list[Rewrite] = [
    (f"(^|{_VOWEL})y", "$1Y"),
    # Plurals.
    ("(?<=ss)es$|(?<=..i)e[ds]$|(?<=ie)[ds]$", "-"),
    (f"^({_TO_FIRST_VOWEL}.*[^us])s$|-", "$1"),
    # Past tenses and participles.
    ("(?:eed|ed|ing)(?:ly)?$", "-$0"),
    (f"^({_TO_REGION_1}.*)-eed.*", "$1ee"),
    (f"^({_TO_FIRST_VOWEL}.*-)(?:ed|ing).*", "$1"),
    (f"(at|bl|iz|^{_TO_REGION_1}(?<={_SHORT_SYLLABLE}))-$", "$1e"),
    (r"([bdfgmnprt])\1-$|-", "$1"),
    (f"(?<=.{_CONSONANT})y$", "i"),
    # Derivational suffixes, outermost first.
    *_build_marking_rules("|".join(_STEP_2), _TO_REGION_1),
    *_build_replacement_rules(_STEP_2),
    *_build_marking_rules("|".join([*_STEP_3, "ative"]), _TO_REGION_1),
    *_build_replacement_rules(_STEP_3),
    (f"^({_TO_REGION_2}.*)-ative$|-", "$1"),
    *_build_marking_rules("|".join(_STEP_4), _TO_REGION_2),
    *_build_replacement_rules(_STEP_4),
    # Remove a trailing "e" or reduce a trailing "ll" to "l".
    (
        f"^({_TO_REGION_2}.*)(?:e|(?<=l)l)$|^({_TO_REGION_1}.*)(?<!{_SHORT_SYLLABLE})e$",
        "$1$2",
    ),
    ("Y", "y"),
]

_EXCEPTIONS = {
    **_IRREGULAR,
    **{word: word for word in _INVARIANT},
    **{
        word + plural: word for word in _INVARIANT_AFTER_STEP_1A for plural in ("", "s")
    },
}


def english_stem(word: Column) -> Column:
    """Return the stem of a word consisting of lowercase ASCII letters."""
    stem = word
    for pattern, replacement in _REWRITES:
        stem = regexp_replace(stem, pattern, replacement)
    short_word = when(length(word) < 3, word)
    return coalesce(dictionary(_EXCEPTIONS, "string")(word), short_word, stem, lit(""))

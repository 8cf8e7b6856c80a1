"""Pure Python reference implementation of the Porter2 stemmer, used to verify the column expression."""

VOWELS = "aeiouy"
# The algorithm's exceptional forms and suffix tables.
IRREGULAR_STEMS = dict(
    pair.split(":")
    for pair in """skis:ski skies:sky dying:die lying:lie tying:tie idly:idl gently:gentl ugly:ugli early:earli
    only:onli singly:singl sky:sky news:news howe:howe atlas:atlas cosmos:cosmos bias:bias andes:andes""".split()
)
STEP_1A_EXCEPTIONS = (
    "inning outing canning herring earring proceed exceed succeed".split()
)
STEP_2_SUFFIXES = dict(
    pair.split(":")
    for pair in """tional:tion enci:ence anci:ance abli:able entli:ent izer:ize ization:ize ational:ate ation:ate
    ator:ate alism:al aliti:al alli:al fulness:ful ousli:ous ousness:ous iveness:ive iviti:ive biliti:ble bli:ble
    ogi:og fulli:ful lessli:less li:""".split()
)
STEP_3_SUFFIXES = dict(
    pair.split(":")
    for pair in "tional:tion ational:ate alize:al icate:ic iciti:ic ical:ic ful: ness: ative:".split()
)
STEP_4_SUFFIXES = "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split()


def _find_region_start(word, start):
    for i in range(start + 1, len(word)):
        if word[i - 1] in VOWELS and word[i] not in VOWELS:
            return i + 1
    return len(word)


def _ends_with_short_syllable(word):
    if len(word) == 2:
        return word[0] in VOWELS and word[1] not in VOWELS
    return (
        len(word) > 2
        and word[-3] not in VOWELS
        and word[-2] in VOWELS
        and word[-1] not in VOWELS + "wxY"
    )


def _split_suffix(word, suffixes):
    suffix = max((s for s in suffixes if word.endswith(s)), key=len, default="")
    return word.removesuffix(suffix), suffix


def stem(word):
    if word in IRREGULAR_STEMS or len(word) < 3:
        return IRREGULAR_STEMS.get(word, word)
    for i, letter in enumerate(word):
        if letter == "y" and (i == 0 or word[i - 1] in VOWELS):
            word = word[:i] + "Y" + word[i + 1 :]
    r1 = next(
        (len(p) for p in ("gener", "commun", "arsen") if word.startswith(p)),
        _find_region_start(word, 0),
    )
    r2 = _find_region_start(word, r1)

    base, suffix = _split_suffix(word, ("sses", "ied", "ies", "us", "ss", "s"))
    if suffix == "sses":
        word = base + "ss"
    elif suffix in ("ied", "ies"):
        word = base + ("i" if len(base) > 1 else "ie")
    elif suffix == "s" and set(base[:-1]) & set(VOWELS):
        word = base
    if word in STEP_1A_EXCEPTIONS:
        return word

    base, suffix = _split_suffix(word, ("eed", "eedly", "ed", "edly", "ing", "ingly"))
    if suffix.startswith("eed"):
        word = base + "ee" if len(base) >= r1 else word
    elif suffix and set(base) & set(VOWELS):
        word = base
        if base.endswith(tuple(letter * 2 for letter in "bdfgmnprt")):
            word = base[:-1]
        elif base.endswith(("at", "bl", "iz")) or (
            len(base) == r1 and _ends_with_short_syllable(base)
        ):
            word = base + "e"
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in VOWELS:
        word = word[:-1] + "i"

    base, suffix = _split_suffix(word, STEP_2_SUFFIXES)
    if (
        suffix
        and len(base) >= r1
        and base[-1] in {"ogi": "l", "li": "cdeghkmnrt"}.get(suffix, base[-1])
    ):
        word = base + STEP_2_SUFFIXES[suffix]
    base, suffix = _split_suffix(word, STEP_3_SUFFIXES)
    if suffix and len(base) >= (r2 if suffix == "ative" else r1):
        word = base + STEP_3_SUFFIXES[suffix]
    base, suffix = _split_suffix(word, STEP_4_SUFFIXES)
    if len(base) >= r2 and (suffix != "ion" or base[-1] in "st"):
        word = base

    base = word[:-1]
    if word.endswith("e") and (
        len(base) >= r2 or (len(base) >= r1 and not _ends_with_short_syllable(base))
    ):
        word = base
    elif word.endswith("ll") and len(base) >= r2:
        word = base
    return word.lower()

"""Russian-to-Latin transliteration as a native Spark expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewise.functions.util import as_col

# Letter map, lower-case Cyrillic to Latin, in alphabet order.  Upper-case
# letters map as their lower case, except the hard and soft signs: lower-case
# ъ and ь vanish, upper-case Ъ and Ь become '_'.
LETTER_MAP = {
    "а": "a", "б": "b", "в": "v", "г": "g", "д": "d", "е": "e", "ё": "e",
    "ж": "zh", "з": "z", "и": "i", "й": "j", "к": "k", "л": "l", "м": "m",
    "н": "n", "о": "o", "п": "p", "р": "r", "с": "s", "т": "t", "у": "u",
    "ф": "f", "х": "kh", "ц": "z", "ч": "ch", "ш": "sh", "щ": "sh", "ъ": "",
    "ы": "y", "ь": "", "э": "e", "ю": "yu", "я": "ya",
}
UPPER_SIGNS_TO = "_"


def transliterate(text) -> Column:
    """Latin lower-case spelling of ``text``; other characters pass unchanged.

    'Владельцы' -> 'vladelzy', 'РУЛЬ' -> 'rul_'.
    """
    out = F.translate(as_col(text), "ЪЬ", UPPER_SIGNS_TO * 2)
    out = F.lower(out)
    for letter, latin in LETTER_MAP.items():
        if len(latin) > 1:
            out = F.replace(out, F.lit(letter), F.lit(latin))
    singles = [(k, v) for k, v in LETTER_MAP.items() if len(v) == 1]
    dropped = "".join(k for k, v in LETTER_MAP.items() if v == "")
    return F.translate(out, "".join(k for k, _ in singles) + dropped,
                       "".join(v for _, v in singles))


def transliterate_py(text: str) -> str:
    """The same mapping in Python, for column names."""
    text = text.replace("Ъ", UPPER_SIGNS_TO).replace("Ь", UPPER_SIGNS_TO).lower()
    return "".join(LETTER_MAP.get(ch, ch) for ch in text)

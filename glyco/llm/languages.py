"""Common words of several languages, as they stand in running text."""

#: The twelve most usual function words of each language, in lower case.
COMMON_WORDS: dict[str, tuple[str, ...]] = {
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist", "nicht", "ein"),
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "with"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "se", "del", "las", "por", "con"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"),
    "it": ("di", "che", "e", "la", "il", "un", "per", "in", "non", "della", "con", "sono"),
    "pt": ("de", "que", "e", "o", "a", "do", "da", "em", "um", "para", "com", "os"),
}

"""Supported transcription languages."""

# Maps each project language to the BCP 47 tag that the recognizer expects.
LANGUAGE_CODES = {
    "en": "en-US",
    "ja": "ja-JP",
    "zh": "cmn-Hans-CN",
    "es": "es-ES",
    "ru": "ru-RU",
    "de": "de-DE",
    "fr": "fr-FR",
    "ko": "ko-KR",
}

# Used for audio that is not associated with a project.
DEFAULT_LANGUAGE_CODE = LANGUAGE_CODES["en"]


def language_code(language: str) -> str:
    """Map a project language to its BCP 47 tag, or null if there is no exact match."""
    cases = " ".join(
        f"WHEN '{name}' THEN '{code}'" for name, code in LANGUAGE_CODES.items()
    )
    return f"CASE {language} {cases} END"

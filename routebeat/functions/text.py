"""Text normalization for matching headers whose spelling varies between publishers."""

import unicodedata

from routebeat.functions.expressions import literal

# Unicode blocks containing accented Latin letters: Latin-1 to Extended-B, and Extended Additional.
LATIN_BLOCKS = (range(0x00A0, 0x0250), range(0x1E00, 0x1F00))
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def _build_unaccent_map() -> dict[str, str]:
    """Map uppercase and caseless characters to their unaccented NFKD form, where that is a single character."""
    mapping = {}
    for character in (chr(code) for block in LATIN_BLOCKS for code in block):
        base_chars = [
            part
            for part in unicodedata.normalize("NFKD", character)
            if not unicodedata.combining(part)
        ]
        if (
            len(base_chars) == 1
            and base_chars[0] != character
            and not character.islower()
        ):
            mapping[character] = base_chars[0]
    return mapping


UNACCENT_MAP = _build_unaccent_map()


def stripped(text: str) -> str:
    """Build a SQL expression that trims leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def folded(text: str) -> str:
    """Build a SQL expression that trims, uppercases and removes both precomposed and combining accents."""
    without_marks = rf"regexp_replace(upper({text}), r'\p{{M}}', '')"
    accented = "".join(UNACCENT_MAP)
    unaccented = "".join(UNACCENT_MAP.values())
    return stripped(
        f"translate({without_marks}, {literal(accented)}, {literal(unaccented)})"
    )

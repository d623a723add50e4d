"""Generate training examples by inserting synthetic PII mentions into unannotated corpus text.

The same synthetic values serve as both PII and hard negatives, and some are repeated elsewhere
without a cue. A model can therefore only succeed by using context and by propagating a label from
one mention to the others.
"""

import random
import re
import string
from collections.abc import Callable, Sequence

Span = tuple[str, int, int]
Example = tuple[str, Sequence[Span]]

# Cue phrases that precede each kind of PII, and those that precede its hard negatives.
CUES = {
    "person": "Mr.|Mrs.|Ms.|Dr.|Prof.|Dear|my name is|signed by|Name:|Regards,|patient|Herr|Frau|"
    "ich heiße|Monsieur|Madame|je m'appelle|Sr.|Sra.|me llamo",
    "address": "lives at|ship to|Address:|moved to|wohnt in|habite au|vive en",
    "local_phone": "call|call me at|Phone:|Tel.|tel:|fax|mobile|Telefon|téléphone|teléfono",
    "secret": "token =|api_key =|secret =|password:|password =|password is|Bearer|Passwort:|clave:",
}
NEGATIVE_CUES = {
    "person": "in|near|the|from|city of|using|der|die|à|en|",
    "address": "about|see|chapter|",
    "local_phone": "order|invoice|ISBN|pages|total|",
    "secret": "commit|checksum|sha1:|version|id =|",
}
# Cues used in their ordinary sense, where the next word is not PII.
NEGATIVE_PHRASES = (
    "the patient was|the patient is|a patient with|the patient has|each patient had|patient care|"
    "dear to|signed by the|signed by all|my name is not|the password is not|bearer of|we call them"
)
STREET_SUFFIXES = "Street|Avenue|Road|Lane|Drive|Boulevard|St.|Ave."
PHONE_FORMATS = (
    "(###) ###-####|###-###-####|###.###.####|0## #######|0# ## ## ## ##|###-####"
)
NUMBER_FORMATS = "####|##.##|####-##-##|################|###.##.###.##|#|##%|v#.#"
# Inclusive code point ranges of some Arabic, Hebrew, Devanagari and Han letters.
CASELESS_LETTERS = ((0x627, 0x63A), (0x5D0, 0x5EA), (0x915, 0x939), (0x4E00, 0x9FA5))


def generate_synthetic_example(prose: str, seed: int) -> Example:
    """Insert synthetic mentions into `prose`, after dropping words that may be real PII."""
    draw = random.Random(seed)
    segments: list[list[tuple[str | None, str]]] = [
        [(None, word)] for word in prose.split() if not re.search("[0-9@=]", word)
    ]

    def insert_mention(cue: str, kind: str | None, value: str) -> None:
        cue = cue.capitalize() if draw.random() < 0.2 else cue
        cue = cue.lower() if value.islower() and draw.random() < 0.5 else cue
        mention = [(None, cue), (kind, value + draw.choice(["", "", ",", "."]))]
        segments.insert(draw.randint(0, len(segments)), mention)

    for kind in draw.choices(list(CUES), weights=[3, 1, 1, 1], k=4):
        value = _GENERATORS[kind](draw)
        label, cues = draw.choice([(kind, CUES), (None, NEGATIVE_CUES)])
        if kind == "address" and label is None:
            value = f"{_random_number(draw, '#|##|###')} {_random_name(draw)}"
        value = value.lower() if draw.random() < 0.25 else value
        insert_mention(_random_choice(draw, cues[kind]), label, value)
        for _ in range(
            draw.choice([0, 1, 1, 2, 5, 12] if kind == "person" else [0, 0, 1])
        ):
            surname_only = kind == "person" and draw.random() < 0.8
            repeat = value.split()[-1] if surname_only else value
            insert_mention(
                "", label, repeat.lower() if draw.random() < 0.15 else repeat
            )
    insert_mention("", None, _random_number(draw, NUMBER_FORMATS))
    if draw.random() < 0.3:
        insert_mention("", None, _random_heading(draw))
    if draw.random() < 0.3:
        insert_mention("", None, _random_choice(draw, NEGATIVE_PHRASES))

    text, spans = "", []
    for kind, words in (part for segment in segments for part in segment if part[1]):
        if kind:
            spans.append((kind, len(text), len(text) + len(words)))
        text += words + " "
    return text, spans


def _random_choice(draw: random.Random, choices: str) -> str:
    return draw.choice(choices.split("|"))


def _random_number(draw: random.Random, formats: str) -> str:
    return re.sub(
        "#", lambda _: draw.choice(string.digits), _random_choice(draw, formats)
    )


def _random_name(draw: random.Random) -> str:
    lengths = [draw.randint(3, 11) for _ in range(draw.randint(1, 2))]
    return " ".join(
        "".join(draw.choices(string.ascii_lowercase, k=n)).title() for n in lengths
    )


def _random_person(draw: random.Random) -> str:
    if draw.random() < 0.88:
        return _random_name(draw)
    first, last = draw.choice(CASELESS_LETTERS)
    lengths = [draw.randint(2, 7) for _ in range(draw.randint(1, 2))]
    return " ".join(
        "".join(chr(draw.randint(first, last)) for _ in range(n)) for n in lengths
    )


def _random_heading(draw: random.Random) -> str:
    words = draw.choices(_random_name(draw).split(), k=draw.randint(2, 12))
    heading = draw.choice([" ", " ", ", ", ". "]).join(words)
    return draw.choice([heading, heading, heading.upper(), heading.lower()])


def _random_address(draw: random.Random) -> str:
    return f"{_random_number(draw, '#|##|###|####')} {_random_name(draw)} {_random_choice(draw, STREET_SUFFIXES)}"


def _random_secret(draw: random.Random) -> str:
    if draw.random() < 0.3:
        return "".join(draw.choices(string.ascii_lowercase, k=draw.randint(6, 24)))
    alphabet = draw.choice(["0123456789abcdef", string.ascii_letters + string.digits])
    value = "".join(
        draw.choices(alphabet, k=draw.choice([10, 12, 16, 20, 24, 32, 40, 64]))
    )
    return draw.choice([value, f'"{value}"', f'"{value}"', f"'{value}'"])


_GENERATORS: dict[str, Callable[[random.Random], str]] = {
    "person": _random_person,
    "address": _random_address,
    "local_phone": lambda draw: _random_number(draw, PHONE_FORMATS),
    "secret": _random_secret,
}

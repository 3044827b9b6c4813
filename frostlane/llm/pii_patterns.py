"""Validated regex patterns for PII, and synthetic training labels for the formats they miss."""

import random
import re
from string import ascii_lowercase

from frostlane.llm.tagger import Span


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# For each kind: a cheap prefilter, the full pattern, and a validator for its matches.
# No pattern backtracks within a failed run, so all take linear time on any input.
_KINDS = {
    "email": (
        "@",
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda value: "@" in value,
    ),
    "ip": (r"\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    "card": ("[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}
BASE_KINDS = tuple(_KINDS)

# Templates for synthetic PII: # is a digit, ^ a hex digit, % a number up to 255 and ~ a word.
SURROGATES = {
    "email": (
        "~@~.com",
        "~.~@~.org",
        "~.##@~#.~.com",
        "~_~@~.~.uk",
        "~ [at] ~ [dot] com",
        "~.~(at)~.org",
        "~[at]~.net",
    ),
    "ip": ("%.%.%.%", "%[.]%[.]%[.]%", "2001:^^^:^^^^:^^^^:^^^^:^^^^:^^^:^^^^"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+## # ## ## ## ##",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
    ),
    "ssn": ("###-##-####",),
}
# Templates for values that resemble PII but are not PII.
HARD_NEGATIVES = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "######",
    "########",
    "#.",
    "#.#.",
    "#.#.#",
    "v#.##.#",
    "#.####",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##",
    "##:##:##",
    "####-####",
    "$#,###.##",
    "###,###,###",
    "(####)",
    "[##]",
    "+##",
    "## ## ##",
    "@~",
    "~.com",
    "~.~",
    "~-~",
    "https://~.org/~/####",
    "~_##",
    "~ at ~",
    "(~)",
    "[~]",
    "^" * 8,
    "^" * 32,
    f'= "{"^" * 40}"',
    "~ ~ ~ ~ ~ ~",
    "~~",
    "~~~~~~~~~~",
    "x" * 60,
    "-" * 40,
)

_PLACEHOLDER_GENERATORS = {
    "#": lambda rng: str(rng.randrange(10)),
    "^": lambda rng: f"{rng.randrange(16):x}",
    "%": lambda rng: str(rng.randrange(256) >> rng.choice((0, 0, 4))),
    "~": lambda rng: "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9))),
}


def base_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost non-overlapping matches, ordered by kind and start."""
    return [
        (kind, *match.span())
        for kind, (prefilter, pattern, is_valid) in _KINDS.items()
        if re.search(prefilter, text)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def make_labelled_example(text: str, rate: float) -> tuple[str, list[Span]]:
    """Build a training text and its labelled spans from an unlabelled text.

    Existing PII is labelled by the patterns, and any standalone 16-digit number is labelled as a
    card. A surrogate or hard negative is inserted after a fraction `rate` of the words, so the
    tagger learns formats that the patterns miss. The result is deterministic for a given text.
    """
    rng = random.Random(text)
    card_spans = [
        ("card", *match.span()) for match in re.finditer(r"\b[0-9]{16}\b", text)
    ]
    parts, cursor = [], 0
    for kind, start, end in sorted(
        base_spans(text) + card_spans, key=lambda span: span[1]
    ):
        if start >= cursor:
            parts += [
                *_with_insertions(text[cursor:start], rate, rng),
                (kind, text[start:end]),
            ]
            cursor = end
    parts += _with_insertions(text[cursor:], rate, rng)

    spans, position = [], 0
    for kind, part in parts:
        if kind:
            spans.append((kind, position, position + len(part)))
        position += len(part)
    return "".join(part for _, part in parts), spans


def _with_insertions(
    segment: str, rate: float, rng: random.Random
) -> list[tuple[str | None, str]]:
    parts = []
    for word in re.split(r"(?<=\s)", segment):
        parts.append((None, word))
        if word[-1:].isspace() and rng.random() < rate:
            kind = rng.choice([*SURROGATES]) if rng.random() < 0.55 else None
            value = _fill_template(
                rng.choice(SURROGATES[kind] if kind else HARD_NEGATIVES), rng
            )
            prefix, suffix = rng.choice(
                [("", "")] * 8 + [("", ","), ("", "."), "<>", '""']
            )
            # Add random adjacent words so the corpus vocabulary does not leak span boundaries.
            prefix = _fill_template(rng.choice(("", "", "~ ")), rng) + prefix
            suffix += _fill_template(rng.choice(("", "", " ~")), rng)
            cased_value = value.upper() if rng.random() < 0.1 else value
            parts += [
                (None, prefix),
                (kind, cased_value),
                (None, suffix + rng.choice("     \n")),
            ]
    return parts


def _fill_template(template: str, rng: random.Random) -> str:
    return re.sub(
        "[#^%~]", lambda match: _PLACEHOLDER_GENERATORS[match[0]](rng), template
    )

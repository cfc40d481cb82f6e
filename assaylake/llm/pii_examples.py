"""Generate training examples for an unlabelled corpus by injecting synthetic PII into its passages.

Hard negatives that resemble PII are also injected, so the model must learn to distinguish them by format and context.
All values are randomly generated and are not taken from real people.
"""

import re
import string
from collections.abc import Sequence
from itertools import cycle, islice
from random import Random

from assaylake.llm.pii_patterns import luhn_remainder, find_pattern_spans
from assaylake.llm.pii_words import WORD_LISTS
from assaylake.llm.span_crf import Example

_CHARACTERS = {
    "9": string.digits,
    "A": string.ascii_uppercase,
    "K": string.ascii_uppercase + string.digits,
    "k": string.ascii_letters + string.digits,
    "x": string.digits + "abcdef",
}

# Square brackets mark the PII span. Braces contain a word list name, alternatives, or a character set with a length.
_PII_TEMPLATES = {
    "email": [
        "{||Email: |contact |mailto:}[{word}{|.|_|-|+}{word}@{word}.{domain}]",
        "[{word}{|.}{9:1-3}@{word}{9:0-1}.{word}.{domain}]",
        "<[{given}.{family}@{word}.{domain}]>",
    ],
    "ip": [
        "{||IP |from |host }[{byte}.{byte}.{byte}.{byte}]",
        "[2{x:3}:{x:3-4}:{x:4}:{x:4}:{x:1-4}:{x:4}:{x:4}:{x:2-4}]",
    ],
    "card": [
        "{||card |Visa }[{card}]",
        "{||Card number: }[{spaced_card}]",
        "{card|Card number:|Visa|Mastercard} [{3|4|5|6}{9:15}]",
    ],
    "phone": [
        "{||Tel. |call |Phone: }[{|+1 }({9:3}) {9:3}-{9:4}]",
        "{||Fax: |call }[{9:3}-{9:3}-{9:4}]",
        "[+{9:1-2} {9:2-3} {9:3-4}{ |-|}{9:4}]",
        "{Tel. |Telefon: |Tél. |teléfono |mobile |phone }[0{9:2-4}{ |/|}{9:6-7}]",
    ],
    "name": [
        "[{given} {family}]",
        "[{given} {Word}]",
        "[{given} {A:1}. {family}]",
        "{Mr.|Mrs.|Ms.|Dr.|Prof.|Herr|Frau|Mme|Sr.|Sra.|Dear} [{Word}]",
        "{Mr.|Mrs.|Ms.|Dr.|Prof.|Name:|my name is|signed|Patient:} [{Word} {Word}]",
    ],
    "address": [
        "{||Address: |lives at }[{9:1-4} {Word} {street}]",
        "[{9:1-4} {Word} {Word} {street}]",
        "[{9:1-3} {rue|avenue|boulevard} {de |du |de la |}{Word}]",
        "[{Calle|Avenida|Plaza} {Word} {9:1-3}]",
        "[{Word} {Straße|Allee|Weg} {9:1-3}]",
    ],
    "birth_date": [
        "{born|born on|DOB|DOB:|date of birth:|geboren am|né le|nacido el} [{date}]",
    ],
    "national_id": [
        "{||SSN |SSN: }[{9:3}-{9:2}-{9:4}]",
        "{passport|Passport no.|passport number|DNI|Ausweis} [{A:0-2}{9:7-8}{A:0-1}]",
    ],
    "iban": [
        "{||IBAN |IBAN: }[{DE|FR|ES|GB|NL|IT|AT|CH}{9:2} {K:4} {9:4} {9:4} {9:4} {9:2-4}]",
        "{||IBAN |account }[{DE|FR|ES|GB|NL|IT|AT|CH}{9:18-25}]",
    ],
    "secret": [
        "{password|passwd|pwd|secret|token|api_key}{=|: | = }[{k:8-24}]",
        "{password|secret|token|api_key}{=|: }[{x:16-40}]",
        '{password|secret|token|key} = "[{x:16-64}]"',
        "[AKIA{K:16}]",
        "[{ghp_|sk_live_|sk-|xoxb-}{k:24-40}]",
        "Bearer [{k:24-48}]",
    ],
}
_HARD_NEGATIVE_TEMPLATES = [
    "{|since |published |updated |Date: |as of }{date}",
    "{|posted |released |signed |held }on {date}",
    "{on|am|le|el} {date}",
    "{version|Version|v|release|section} {9:1}{|.0|.1|.2.1}",
    "{order|invoice|ticket|No.|page|item|room} {9:1-9}",
    "{||||order |tracking |serial }{serial}",
    "{serial}",
    "ISBN 978-{9:1}-{9:3}-{9:5}-{9:1}",
    "{$|€||}{9:1-3}{,|.| }{9:3}{|.00|%}",
    "{9:1-2}:{9:2}",
    "{19|20}{9:2}{|-2020}",
    "{9:1-4} {word} {9:1-4}",
    "{9:1-4} {9:1-4} {9:1-3} {9:1-3} {9:1-4}",
    "{9:1-3} {Word} {Word}",
    "{9:1-3} {word} {|the |de |la }{Word}",
    "{9:1-2}{|.0|.1} {of|in|for|by|to} {|the |this }{Word}",
    "{9:1-2}{.|)|.1} {Word} {word} {Word}",
    "{The|This|A|In|For|Der|Die|Le|La|El} {Word}",
    "{word}{.|/|-|_}{word}{.|/|-|_}{word}",
    "{commit|sha|checksum|md5} {x:7-40}",
    "https://{word}.{domain}/{word}/{9:2-6}",
    "{word}_{word}={9:1-3}",
    "{|the |under the }{Word} {thing}",
    "{Word} {Word} {thing}",
    "{A:2-4} {Word} {thing}",
    "{A:2} {A:2}-{A:2} {9:1}.0",
    "{Word} {Word} {Word} {Word}",
    "{password|token|secret|key|name|phone}: {word} {word}",
]

_PLACEHOLDER = re.compile(r"\{([^{}]*)\}")
# Passages that may contain unlabelled secrets or account numbers would train the model to miss them.
_POSSIBLE_PII = re.compile(r"(?=\w*\d)\w{12}")


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` labelled examples by injecting synthetic PII or hard negatives into ``passages``."""
    rng = Random(seed)
    clean = [
        passage
        for passage in passages
        if not find_pattern_spans(passage) and not _POSSIBLE_PII.search(passage)
    ]
    filler = [" ".join(_word(rng) for _ in range(12)).capitalize() for _ in range(20)]
    return [
        _inject_value(passage, rng) for passage in islice(cycle(clean + filler), count)
    ]


def _inject_value(passage: str, rng: Random) -> Example:
    boundaries = [0, *(match.end() for match in re.finditer(r"\s", passage + " "))]
    insert_pos = rng.choice(boundaries)
    before = (passage + " ")[:insert_pos]
    after = passage[insert_pos:]
    kind = rng.choice([*_PII_TEMPLATES, "name", "secret", *[None] * 9])
    template = rng.choice(_PII_TEMPLATES.get(kind, _HARD_NEGATIVE_TEMPLATES))
    snippet = _PLACEHOLDER.sub(lambda match: _fill_placeholder(match[1], rng), template)
    if passage.isupper():
        snippet = snippet.upper()
    separator = rng.choice(["", "", "", "", ".", ",", "!"]) + rng.choice(
        "   \n"
    ) * bool(after)
    if kind is None:
        return before + snippet + separator + after, []
    prefix, value, suffix = re.split(r"[\[\]]", snippet)
    start = len(before + prefix)
    return before + prefix + value + suffix + separator + after, [
        (start, start + len(value), kind)
    ]


def _fill_placeholder(placeholder: str, rng: Random) -> str:
    if "|" in placeholder:
        return rng.choice(placeholder.split("|"))
    if placeholder in WORD_LISTS:
        return rng.choice(WORD_LISTS[placeholder].split())
    if ":" in placeholder:
        charset, *lengths = re.split("[:-]", placeholder)
        return "".join(
            rng.choices(
                _CHARACTERS[charset], k=rng.randint(int(lengths[0]), int(lengths[-1]))
            )
        )
    match placeholder:
        case "word":
            return _word(rng)
        case "Word":
            return _word(rng).capitalize()
        case "byte":
            return str(rng.randrange(256))
        case "card":
            return _random_card_number(rng)
        case "serial":
            return _random_luhn_number(
                rng.choice(string.digits), rng.randint(1, 9), rng
            )
        case "spaced_card":
            return rng.choice(" -").join(re.findall("....", _random_card_number(rng)))
        case _:
            return _random_date(rng)


def _word(rng: Random) -> str:
    syllables = (
        rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 4))
    )
    return "".join(syllables) + rng.choice(["", "n", "r", "s"])


def _random_card_number(rng: Random) -> str:
    return _random_luhn_number(rng.choice("3456"), 0, rng)


def _random_luhn_number(first_digit: str, remainder: int, rng: Random) -> str:
    """Generate a 16-digit number with the given first digit and Luhn ``remainder``."""
    digits = first_digit + "".join(rng.choices(string.digits, k=14))
    return digits + str((remainder - luhn_remainder(digits + "0")) % 10)


def _random_date(rng: Random) -> str:
    year = rng.randint(1930, 2025)
    month = rng.randint(1, 12)
    day = rng.randint(1, 28)
    month_name = WORD_LISTS["month"].split()[month - 1]
    numeric_dates = [
        f"{year}-{month:02}-{day:02}",
        f"{month:02}/{day:02}/{year}",
        f"{day}.{month}.{year}",
    ]
    return rng.choice(
        [*numeric_dates, f"{day} {month_name} {year}", f"{month_name} {day}, {year}"]
    )

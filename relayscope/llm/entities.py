"""PII entity types, with their detection patterns and surrogate generators.

Everything here builds column expressions. An entity's *value* is its normalised form: lowercased and, for numbers,
stripped of separators, so that all variants of one entity get the same surrogate. ``apply_mention_format`` restores
the original formatting.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    conv,
    get,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    right,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from relayscope.llm.expressions import case_when, let


def _char_range(first: str, last: str, step: int = 1) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1, step)))


# (pattern, replacement alphabet) pairs. Vowels map to vowels to keep names pronounceable.
ALPHABETS = (
    ("[0-9]", "0123456789"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    (r"\p{IsLatin}", "bcdfghjklmnprstvz"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстш"),
    ("[αεηιουωάέήίόύώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsArabic}", _char_range("ت", "غ")),
    (r"\p{IsHebrew}", _char_range("א", "י")),
    (r"[\p{IsDevanagari}&&\p{L}]", _char_range("क", "न")),
    (r"\p{IsHiragana}", _char_range("か", "も")),
    (r"\p{IsKatakana}", _char_range("カ", "モ")),
    (r"\p{IsHangul}", _char_range("가", "히", 196)),
    (r"\p{IsHan}", _char_range("一", "龥", 211)),
    (r"[\p{L}\p{N}]", "bcdfghjklmnprstvz"),
)
_HEX_ALPHABETS = (("[0-9a-f]", "0123456789abcdef"),)

# Common given names, with one list per script and gender (female, then male).
GIVEN_NAMES = tuple(
    names.split()
    for names in (
        """alice anna barbara camille carmen chloé claudia elena elizabeth emily emma hannah isabel jane jennifer
        jessica julia karen katharina laura linda lisa lucía maria maría marie mary monika nathalie olivia patricia
        petra sabine sarah sofia sophie susan ursula""",
        """ahmed andreas antonio carlos charles daniel david françois george hans jacques james javier john josé
        joseph juan jürgen klaus luis manuel matthew michael miguel nicolas paul peter philippe pierre richard robert
        stefan thomas william wolfgang""",
        "анастасия анна дарья екатерина елена ирина мария наталья ольга светлана татьяна юлия",
        "александр алексей андрей владимир дмитрий иван игорь максим михаил николай павел сергей",
        "αικατερίνη άννα βασιλική γεωργία δήμητρα ειρήνη ελένη μαρία σοφία",
        "αλέξανδρος βασίλης γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος",
    )
)
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora господин госпожа".split()

# English street address suffixes.
STREET_TYPES = (
    "Street St Avenue Ave Road Rd Boulevard Blvd Lane Ln Drive Terrace Parkway".split()
)

# Gender-specific suffixes of Russian and Greek family names.
_GENDERED_ENDING = "(?<=..)(?:[ое]ва?|ина?|ск(?:ий|ая)|[οηαόήά][ςσ]|ο[υύ])$"

_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES for name in names]
_NAME_WORD = r"(?:[OD]'|Ma?c)?\p{Lu}\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?"
_NAME_STOP_WORDS = "The|This|That|And|But|For|With|From|In|On|At|Of|To|Is|Was|Der|Die|Das|Und|Le|La|Les|El|Los"
_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_NAME = "(?i:passw(?:or)?d|token|secret|(?:api|access|secret)[_-]?key)"
_HEX_GROUP = "[0-9a-fA-F]{1,4}"
_STREET_TYPE = "|".join(STREET_TYPES)


def _seeded_randint(
    seed: Column, index: Column | int, n_choices: Column | int
) -> Column:
    return pmod(xxhash64(seed, lit(index)), n_choices).cast("int")


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _scramble(value: Column, seed: Column, slack: int, alphabets=ALPHABETS) -> Column:
    """Replace each letter and digit with a pseudorandom character of the same class.

    ``slack`` is the number of extra characters to append, drawn from the class of the last character.
    """

    def replace(character: Column, index: Column) -> Column:
        replacements = (
            (
                character.rlike(pattern),
                substring(
                    lit(alphabet),
                    _seeded_randint(seed, index, len(alphabet)) + 1,
                    lit(1),
                ),
            )
            for pattern, alphabet in alphabets
        )
        return case_when(replacements).otherwise(character)

    template = concat(value, repeat(right(value, lit(1)), slack)) if slack else value
    return concat_ws("", transform(_split_characters(template), replace))


def _scramble_digits(value: Column, seed: Column, slack: int) -> Column:
    return _scramble(value, seed, slack, ALPHABETS[:1])


def _scramble_hex(value: Column, seed: Column, slack: int) -> Column:
    return _scramble(value, seed, slack, _HEX_ALPHABETS)


def _suffix_preserving_scrambler(
    suffix_pattern: str,
) -> Callable[[Column, Column, int], Column]:
    def generate(value: Column, seed: Column, slack: int) -> Column:
        return concat(
            _scramble(regexp_replace(value, suffix_pattern, ""), seed, slack),
            regexp_extract(value, suffix_pattern, 0),
        )

    return generate


def _generate_secret(value: Column, seed: Column, slack: int) -> Column:
    is_hexadecimal = value.rlike("^[0-9a-f-]+$")
    return when(is_hexadecimal, _scramble_hex(value, seed, slack)).otherwise(
        _scramble(value, seed, slack)
    )


def _generate_phone(value: Column, seed: Column, slack: int) -> Column:
    return concat(
        (_seeded_randint(seed, -1, 8) + 2).cast("string"),
        _scramble_digits(substr(value, lit(2)), seed, slack),
    )


def _generate_street_address(value: Column, seed: Column, slack: int) -> Column:
    """Generate an address with the same street type and a house number with no leading zero."""
    rest = _suffix_preserving_scrambler(" [a-z]+$")(substr(value, lit(2)), seed, slack)
    return concat((_seeded_randint(seed, -1, 9) + 1).cast("string"), rest)


def _generate_ipv4(value: Column, seed: Column, slack: int) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count when ``slack`` is zero."""

    def generate_octet(octet: Column, index: Column) -> Column:
        ranges = {1: (1, 9), 2: (10, 90), 3: (100, 124)}
        same_width_cases = (
            (length(octet) == width, low + _seeded_randint(seed, index, count))
            for width, (low, count) in ranges.items()
        )
        return (
            _seeded_randint(seed, index, 256) if slack else case_when(same_width_cases)
        ).cast("string")

    return concat_ws(".", transform(split(value, r"\."), generate_octet))


def _luhn_remainder(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .try_cast("int")
        )

    return (
        aggregate(
            transform(_split_characters(reverse(digits)), apply_weight),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def _generate_card_number(value: Column, seed: Column, slack: int) -> Column:
    """Generate a Luhn-valid card number, preserving the first digit, which identifies the network."""

    def append_check_digit(account: Column) -> Column:
        return concat(
            account,
            pmod(-_luhn_remainder(concat(account, lit("0"))), 10).cast("string"),
        )

    return let(
        concat(
            left(value, lit(1)), _scramble_digits(substr(value, lit(3)), seed, slack)
        ),
        append_check_digit,
    )


def _iban_remainder(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    return aggregate(
        _split_characters(concat(substr(value, lit(5)), left(value, lit(4)))),
        lit(0),
        update_remainder,
    )


def _generate_iban(value: Column, seed: Column, slack: int) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""

    def build_iban(account: Column) -> Column:
        country = left(value, lit(2))
        check_digits = 98 - _iban_remainder(concat(country, lit("00"), account))
        return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)

    return let(_scramble(substr(value, lit(5)), seed, slack, ALPHABETS[:3]), build_iban)


class EntityKind(NamedTuple):
    """Detection and replacement rules for one entity type.

    ``pattern`` matches the entity and ``lead`` matches a prefix that is left unchanged. ``invent`` generates a
    candidate surrogate from a value, a seed and a slack that relaxes the format.
    """

    name: str
    pattern: str
    invent: Callable[[Column, Column, int], Column]
    lead: str = ""
    has_separators: bool = False
    is_valid: Callable[[Column], Column] | None = None


ENTITY_KINDS = (
    EntityKind(
        "email",
        r"[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
        _suffix_preserving_scrambler(r"\.[^.]+$"),
    ),
    EntityKind(
        "secret",
        r"""[^\s"',;]{5,2000}[\p{L}\p{N}]""",
        _generate_secret,
        lead=_SECRET_NAME + r"""["']? ?(?:= ?["']?|: ?["']|: ?(?=\S{0,99}\d))""",
    ),
    EntityKind(
        "access_key",
        r"[\w-]{15,200}\w",
        _generate_secret,
        lead=r"AKIA|ASIA(?=\w{0,15}\d)|gh[opsu]_|sk_live_|sk-|xox[abp]-",
    ),
    EntityKind(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _generate_iban,
        has_separators=True,
        is_valid=lambda value: _iban_remainder(value) == 1,
    ),
    EntityKind(
        "card",
        r"(?<!\d\.)[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _generate_card_number,
        has_separators=True,
        is_valid=lambda value: _luhn_remainder(value) == 0,
    ),
    EntityKind(
        "ipv4", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)", _generate_ipv4
    ),
    EntityKind("mac", r"[0-9a-fA-F]{2}(?::[0-9a-fA-F]{2}){5}(?!:\w)", _scramble_hex),
    EntityKind(
        "ipv6",
        rf"[0-9a-fA-F]{{4}}(?=:)(?:(?::{_HEX_GROUP}){{7}}|(?::{_HEX_GROUP}){{0,5}}:(?::{_HEX_GROUP}){{1,6}})",
        _scramble_hex,
    ),
    EntityKind(
        "social_security", r"\d{3}-\d\d-\d{4}", _scramble_digits, has_separators=True
    ),
    EntityKind(
        "phone",
        r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
        _generate_phone,
        lead=r"(?:\+\d{1,3}[ .-]?)?",
        has_separators=True,
    ),
    EntityKind(
        "phone",
        r"\d(?:[ .-]?\d){6,11}(?![.-]\d)",
        _generate_phone,
        lead=r"\+(?:\d{1,3}[ .-]|[17]|\d\d)",
        has_separators=True,
    ),
    EntityKind(
        "street_address",
        rf"[1-9]\d{{0,4}}[A-Z]?(?: {_NAME_WORD}){{1,3}} (?:{_STREET_TYPE})",
        _generate_street_address,
    ),
)

GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"

_SURROGATE_GENERATORS = {
    **{kind.name: kind.invent for kind in ENTITY_KINDS},
    FAMILY_NAME: _suffix_preserving_scrambler(_GENDERED_ENDING),
}
_STRUCTURED_ENTITY = "|".join(
    f"(?:{kind.lead})(?:{kind.pattern})" for kind in ENTITY_KINDS
)
_NAME_PREFIX = rf"(?:{'|'.join(TITLES)})\.?|{'|'.join(name.capitalize() for name in _ALL_GIVEN_NAMES)}"
_FULL_NAME = (
    rf"(?=\p{{L}}{{2,12}}+\.? \p{{Lu}})(?:{_NAME_PREFIX})"
    rf"(?: \p{{Lu}}\.)?(?: (?!(?:{_NAME_STOP_WORDS}){_WORD_END}){_NAME_WORD}){{1,3}}"
)

# Most words are lowercase and followed by a space and a letter. Rejecting them early avoids trying every pattern.
_NO_PLAIN_WORD = r"(?![a-zß-ÿ]++,? \p{L})"

ENTITY_PATTERN = (
    f"{_WORD_START}{_NO_PLAIN_WORD}(?:{_STRUCTURED_ENTITY}|{_FULL_NAME}){_WORD_END}"
)
"""Matches somewhere in every text that has an entity."""

_MENTION_PATTERN = (
    f"{_WORD_START}{_NO_PLAIN_WORD}(?:{_STRUCTURED_ENTITY}|{_NAME_WORD}){_WORD_END}"
)


def _mention_struct(
    kind: Column, prefix: Column, surface_form: Column, value: Column
) -> Column:
    return struct(
        kind.alias("kind"),
        prefix.alias("lead"),
        surface_form.alias("shown"),
        value.alias("value"),
    )


def _match_entity_kind(kind: EntityKind, candidate: Column) -> tuple[Column, Column]:
    anchored_pattern = f"^({kind.lead})({kind.pattern})$"
    prefix, surface_form = (
        regexp_extract(candidate, anchored_pattern, group) for group in (1, 2)
    )
    value = lower(
        regexp_replace(surface_form, r"\W", "") if kind.has_separators else surface_form
    )
    kind_name = (
        when(kind.is_valid(value), kind.name) if kind.is_valid else lit(kind.name)
    )
    return candidate.rlike(anchored_pattern), _mention_struct(
        kind_name, prefix, surface_form, value
    )


def find_mentions(text: Column) -> Column:
    """Return the candidate entity mentions in text order.

    Each has a ``kind``, a ``lead`` (prefix), a ``shown`` (surface form) and a normalised ``value``. The kind is null
    for candidates that fail validation. A name is detected by a preceding title or known given name, after which its
    words are treated as names anywhere in the same text.
    """

    def classify_mentions(name_words: Column) -> Column:
        def classify(candidate: Column) -> Column:
            name_kind = when(
                lower(candidate).isin(_ALL_GIVEN_NAMES), GIVEN_NAME
            ).otherwise(FAMILY_NAME)
            kind = when(
                array_contains(name_words, candidate) & ~candidate.isin(TITLES),
                name_kind,
            )
            name_mention = _mention_struct(kind, lit(""), candidate, lower(candidate))
            structured_mention = case_when(
                _match_entity_kind(kind, candidate) for kind in ENTITY_KINDS
            )
            return coalesce(
                when(~candidate.rlike(f"^{_NAME_WORD}$"), structured_mention),
                name_mention,
            )

        return transform(regexp_extract_all(text, lit(_MENTION_PATTERN), 0), classify)

    full_names = regexp_extract_all(
        text, lit(f"{_WORD_START}{_FULL_NAME}{_WORD_END}"), 0
    )
    return let(
        array_distinct(split(concat_ws(" ", full_names), " ")), classify_mentions
    )


def text_between_mentions(text: Column) -> Column:
    """Return the text segments before each mention from ``find_mentions`` and after the last one."""
    return split(text, _MENTION_PATTERN)


def invent(kind: Column, value: Column, seed: Column, slack: int) -> Column:
    """Generate a candidate surrogate for any kind except given names. ``slack`` lets it be longer than the value."""
    return case_when(
        (kind == name, generator(value, seed, slack))
        for name, generator in _SURROGATE_GENERATORS.items()
    )


def apply_mention_format(mention: Column, surrogate: Column) -> Column:
    """Format a surrogate with the mention's letter case and, for numbers, its separators."""
    kind = mention["kind"]
    surface_form = mention["shown"]

    def insert_separators(separators: Column) -> Column:
        characters = _split_characters(upper(surrogate))
        return concat_ws(
            "",
            transform(
                characters,
                lambda character, index: concat_ws(
                    "", get(separators, index), character
                ),
            ),
        )

    def match_case(new_char: Column, old_char: Column) -> Column:
        return when(old_char != lower(old_char), upper(new_char)).otherwise(new_char)

    kinds_with_separators = [kind.name for kind in ENTITY_KINDS if kind.has_separators]
    return (
        when(
            kind.isin(kinds_with_separators),
            let(split(surface_form, r"\w"), insert_separators),
        )
        .when(
            (surface_form == upper(surface_form))
            & (surface_form != lower(surface_form)),
            upper(surrogate),
        )
        .otherwise(
            concat_ws(
                "",
                zip_with(
                    _split_characters(surrogate),
                    _split_characters(surface_form),
                    match_case,
                ),
            )
        )
    )

"""Column expressions that detect personal data (PII) and credentials in text.

A *mention* is a struct of ``lead`` (a preserved label, key prefix or country code), the original ``value``, its
``kind``, and its ``identity``: the value normalised for the case and separators in which two mentions of the same
entity may differ. A match that fails its checksum has a null kind and is left unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender, excluding those that are also ordinary words.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amanda Amélie Angela Anna Barbara Camille Carmen Catherine Charlotte Chloé Claudia
        Elena Elizabeth Emily Emma Fatima Gabriela Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Katharina
        Laura Linda Lisa Lucía Margaret Maria María Marie Mary Michelle Monika Nancy Nathalie Olivia Patricia Priya
        Rachel Sabine Sandra Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Alejandro Alexander Andreas Andrew Anthony Antonio Benjamin Brian Carlos Charles
        Christopher Daniel David Edward Francisco François George Hans Jacques James Javier John Jorge José Joseph
        Juan Jürgen Kevin Klaus Luis Manuel Matthew Michael Miguel Mohammed Nicolas Paul Pedro Peter Philippe Pierre
        Richard Robert Stefan Steven Thomas William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Пётр Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]

_TITLES = r"(?:Mr|Mrs|Ms|Dr|Prof|Sr|Sra|Mme|Mlle)\.?|Miss|Herr|Frau|Monsieur|Madame|Señor|Señora"
# Latin, Greek and Cyrillic letters, and digits. Other scripts may be adjacent to an entity without a space.
_ALNUM = "0-9A-Za-zÀ-ÖØ-öø-ɏΆ-ώЀ-ӿ"
_START = f"(?<![{_ALNUM}])"
_END = f"(?![{_ALNUM}])"
_NAME_PATTERN = r"(?:O'|Mc|Mac)?\p{Lu}\p{Ll}{1,40}(?:-\p{Lu}\p{Ll}{1,40})?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_SECRET_LABEL = (
    r"""(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)["']?"""
)

# (kind, prefix regex, value regex). Earlier patterns take precedence when several match at the same position.
_PATTERNS = (
    (
        "email",
        "",
        rf"[{_ALNUM}][{_ALNUM}._%+-]{{0,63}}+@(?:[{_ALNUM}-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}",
    ),
    (
        "secret",
        _SECRET_LABEL + r"""(?: ?= ?|: ?(?=\S{0,64}\d))["']?""",
        r"""[^\s"',;]{5,}[0-9A-Za-z]""",
    ),
    ("secret", "AKIA|ASIA", "[0-9A-Z]{16}"),
    (
        "secret",
        "gh[pousr]_|xox[abp]-|sk_live_|sk-|AIza",
        "[0-9A-Za-z_-]{19,}[0-9A-Za-z]",
    ),
    ("iban", "", r"[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?"),
    (
        "card",
        r"(?<!\d\.)",
        r"[2-6]\d{3}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    ),
    ("ipv4", r"(?<!\d\.)", rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    (
        "ipv6",
        "",
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    ),
    ("national_id", "", r"\d{3}-\d\d-\d{4}"),
    ("phone", r"(?:\+?1[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"),
    (
        "phone",
        r"\+(?:\d{1,3}[ .-]|[17]|\d\d)",
        r"(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}",
    ),
)
# Every match of the patterns above contains one of these, which are far cheaper to search for.
_PREFILTER_PATTERN = "[0-9@=:_-]|A[KSI]"
NUMBER_KINDS = ("iban", "card", "national_id", "phone")


def extract_person_names(text: Column) -> Column:
    """Extract the distinct words of person names: those after a title, or a known given name and the next word."""
    given_names = "|".join(ALL_GIVEN_NAMES)
    pattern = rf"(?=\p{{Lu}}){_START}(?:(?:{_TITLES}) |(?=(?:{given_names}) {_NAME_PATTERN}))({_NAME_PATTERN}(?: {_NAME_PATTERN})?){_END}"
    full_names = F.regexp_extract_all(text, F.lit(pattern), 1)
    return F.array_distinct(
        F.flatten(F.transform(full_names, lambda full_name: F.split(full_name, " ")))
    )


def extract_mentions(text: Column, names: Column) -> Column:
    """Extract mentions in text order. Each word from :func:`extract_person_names` matches anywhere, even alone."""
    matches = (
        F.when(
            F.size(names) > 0,
            F.regexp_extract_all(
                text, F.lit(_build_combined_pattern(_NAME_PATTERN)), 0
            ),
        )
        .when(
            text.rlike(_PREFILTER_PATTERN),
            F.regexp_extract_all(text, F.lit(_build_combined_pattern()), 0),
        )
        .otherwise(F.array())
    )
    return F.transform(
        F.transform(matches, lambda match: _parse_mention(match, names)),
        _resolve_identity,
    )


def split_on_mentions(text: Column, names: Column) -> Column:
    """Split text into the segments before, between and after the matches of :func:`extract_mentions`."""
    return F.when(
        F.size(names) > 0, F.split(text, _build_combined_pattern(_NAME_PATTERN))
    ).otherwise(F.split(text, _build_combined_pattern()))


def luhn_remainder(digits: Column) -> Column:
    """Compute the Luhn checksum, which is 0 for a valid card number."""
    terms = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, index: F.when(
            index % 2 == 1, F.translate(digit, "123456789", "246813579")
        ).otherwise(digit),
    )
    return (
        F.aggregate(terms, F.lit(0), lambda acc, digit: acc + digit.try_cast("int"))
        % 10
    )


def iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""
    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    digits = F.array_join(
        F.transform(F.split(rotated, ""), lambda character: F.conv(character, 36, 10)),
        "",
    )
    return F.aggregate(
        F.split(digits, ""),
        F.lit(0),
        lambda acc, digit: (10 * acc + digit.try_cast("int")) % 97,
    )


def _build_combined_pattern(*extra_patterns: str) -> str:
    alternatives = [f"(?:{prefix})(?:{value})" for _, prefix, value in _PATTERNS]
    return f"{_START}(?:{'|'.join([*alternatives, *extra_patterns])}){_END}"


def _parse_mention(match: Column, names: Column) -> Column:
    def build_mention(kind: Column, prefix: Column) -> Column:
        return F.struct(
            kind.alias("kind"),
            prefix.alias("lead"),
            F.substr(match, F.length(prefix) + 1).alias("value"),
        )

    anchored_patterns = [
        (F.lit(kind), f"^({prefix})(?:{value})$") for kind, prefix, value in _PATTERNS
    ]
    cases = [
        F.when(
            match.rlike(pattern),
            build_mention(kind, F.regexp_extract(match, pattern, 1)),
        )
        for kind, pattern in anchored_patterns
    ]
    given_name_case = F.when(
        F.array_contains(F.split(F.lit(" ".join(ALL_GIVEN_NAMES)), " "), match),
        "given_name",
    )
    name_kind = F.when(
        F.array_contains(names, match), given_name_case.otherwise("surname")
    )
    return F.coalesce(*cases, build_mention(name_kind, F.lit("")))


def _resolve_identity(parsed: Column) -> Column:
    kind, value = parsed["kind"], parsed["value"]
    compact = F.translate(value, " ().-", "")
    identity = (
        F.when(kind.isin(*NUMBER_KINDS), compact)
        .when(kind == "secret", value)
        .otherwise(F.lower(value))
    )
    is_valid = F.when(kind == "card", luhn_remainder(compact) == 0).when(
        kind == "iban", iban_remainder(compact) == 1
    )
    return F.struct(
        F.when(is_valid.otherwise(True), kind).alias("kind"),
        identity.alias("identity"),
        parsed["lead"].alias("lead"),
        value.alias("value"),
    )

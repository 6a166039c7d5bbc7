"""Keyed, format-preserving pseudonymisation of PII, using only built-in DataFrame functions.

A surrogate preserves its entity's kind, format, script and, for names, gender. Card numbers and IBANs get valid
check digits. All mentions of an entity map to the same surrogate across the corpus, and each mention keeps its
case and digit grouping. Surrogates are checked against each other and against all real entities, and regenerated
on collision, so distinct entities remain distinct. Listed given names are permuted among themselves.

The same key produces the same surrogates in another corpus, except for those regenerated after a collision. Anyone
with the key can verify a guessed original value, and Spark's query plans and event logs expose a digest that
allows the same attack: treat both as secret.
"""

from __future__ import annotations

import hashlib
import hmac
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm import entities
from holdfast.plans.lineage import checkpoint_table, evaluate_once, stage_as_parquet
from holdfast.plans.lookup import LookupTable
from holdfast.plans.ordered import first_per_key

_ENTITY_KEY = ["kind", "identity"]
# After this many collisions the format is considered exhausted, and each further attempt adds a character.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 8
_MAX_ATTEMPTS = 40

# Pairs of (character class, replacement alphabet). Characters that match no class are left unchanged.
_ALPHABETS = (
    ("[0-9]", "0123456789"),
    ("[A-Z]", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("[aeiouyà-æè-ïò-öø-ý]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    ("[αάεέηήιίοόυύωώ]", "αεηιοω"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстф"),
    (r"\p{IsGreek}", "βγδθκλμνπρτφχ"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)
# Surname suffixes that indicate gender in Slavic languages and Greek.
_GENDERED_ENDING = (
    "(?<=..)(?:[оеё]ва?|ина?|ск(?:ий|ая)|ov[aá]?|eva?|sk[ia]|[οηαή]ς|ου)$"
)


def pseudonymise(
    docs: DataFrame, key: str, kinds_column: str | None = None
) -> DataFrame:
    """Replace the entities in ``text`` with surrogates, preserving all rows and columns.

    Texts without entities, including null and empty ones, are returned unchanged. Ids are not used. If
    ``kinds_column`` is given, it lists the kind of each replaced mention, overwriting any column of that name.
    """
    digest = hashlib.sha256(key.encode()).hexdigest()
    text, names = F.col("row.text"), F.col("names")
    df = docs.select(F.struct("*").alias("row")).withColumn(
        "names", entities.extract_person_names(text)
    )
    mentions_col = entities.extract_mentions(text, names).alias("mentions")
    # Staging keeps the row numbers stable and avoids repeating entity extraction in later steps.
    df = stage_as_parquet(
        df.select("*", mentions_col, F.monotonically_increasing_id().alias("row_no"))
    )

    mentions = df.select("row_no", F.posexplode("mentions")).select(
        "row_no", "pos", "col.*"
    )
    lookup = LookupTable(
        _assign_surrogates(
            mentions.filter(F.col("kind").isNotNull()).select(*_ENTITY_KEY), digest
        )
    )
    replacement_struct = F.struct(
        "pos", F.concat("lead", _format_surrogate()).alias("text")
    )
    replacements = (
        lookup.added_to(mentions, _ENTITY_KEY, ["row_no"])
        .groupBy("row_no")
        .agg(
            F.sort_array(F.collect_list(replacement_struct))["text"].alias(
                "replacements"
            )
        )
    )
    gaps = entities.split_on_mentions(text, names)
    parts = F.zip_with(
        gaps, "replacements", lambda gap, replacement: F.concat_ws("", gap, replacement)
    )
    rewritten_df = df.filter(F.size("mentions") > 0).join(replacements, "row_no")
    rewritten_df = rewritten_df.select(
        F.col("row").withField("text", F.array_join(parts, "")).alias("row"), "mentions"
    )
    result_df = (
        df.filter(F.size("mentions") == 0)
        .select("row", "mentions")
        .unionByName(rewritten_df)
    )

    row = (
        F.col("row").withField(kinds_column, F.array_compact("mentions.kind"))
        if kinds_column
        else F.col("row")
    )
    return result_df.select(row.alias("row")).select("row.*")


def _assign_surrogates(mentions: DataFrame, digest: str) -> DataFrame:
    """Return one row per entity with a unique ``surrogate``, retrying on collisions."""
    entities_df = checkpoint_table(mentions.distinct())
    is_given_name = F.col("kind") == "given_name"
    name_map = _build_given_name_map(digest)
    assigned_dfs = [
        entities_df.filter(is_given_name).withColumn(
            "surrogate", F.try_element_at(name_map, "identity")
        )
    ]
    pending_df = entities_df.filter(~is_given_name)
    reserved_df = entities_df.select(F.col("identity").alias("surrogate"))
    for attempt in range(_MAX_ATTEMPTS):
        seed = F.sha2(
            F.concat_ws("\n", F.lit(f"{digest} {attempt}"), *_ENTITY_KEY), 256
        )
        candidates_df = pending_df.withColumn("seed", seed).select(
            *_ENTITY_KEY, evaluate_once(_generate_surrogate(attempt)).alias("surrogate")
        )
        available_df = candidates_df.filter(
            F.try_element_at(name_map, "surrogate").isNull()
        ).join(reserved_df, "surrogate", "left_anti")
        assigned_dfs.append(
            checkpoint_table(first_per_key(available_df, ["surrogate"], _ENTITY_KEY))
        )
        pending_df = checkpoint_table(
            pending_df.join(assigned_dfs[-1], _ENTITY_KEY, "left_anti")
        )
        if pending_df.isEmpty():
            return reduce(DataFrame.unionByName, assigned_dfs)
        reserved_df = reserved_df.union(assigned_dfs[-1].select("surrogate"))
    raise ValueError(f"no unused surrogate is left for {pending_df.count()} entities")


def _build_given_name_map(digest: str) -> Column:
    """Map each given name to the next one of the same script and gender, in a cycle ordered by HMAC."""
    pairs = []
    for names in entities.GIVEN_NAMES.values():
        cycle = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(digest.encode(), name.encode(), "sha256"),
        )
        pairs += [f"{cycle[index - 1]}:{name}" for index, name in enumerate(cycle)]
    return F.str_to_map(F.lit(",".join(pairs)))


def _generate_surrogate(attempt: int) -> Column:
    """Generate a deterministic surrogate from a row's ``kind``, ``identity`` and ``seed``."""
    kind, identity = F.col("kind"), F.col("identity")
    prefix = (
        F.when(kind == "card", F.left(identity, F.lit(1)))
        .when(kind == "iban", F.concat(F.left(identity, F.lit(2)), F.lit("00")))
        .when(
            kind == "phone",
            F.coalesce(
                F.regexp_substr(identity, F.lit("^[01]")),
                _random_char(F.lit("23456789"), -1),
            ),
        )
        .otherwise("")
    )
    suffix = (
        F.when(kind == "card", "0")
        .when(kind == "email", F.regexp_extract(identity, r"\.[a-z]+$", 0))
        .when(kind == "surname", F.regexp_extract(identity, _GENDERED_ENDING, 0))
        .otherwise("")
    )
    body = F.substr(
        identity,
        F.length(prefix) + 1,
        F.length(identity) - F.length(prefix) - F.length(suffix),
    )
    body = F.concat(
        body,
        F.repeat(
            F.right(body, F.lit(1)),
            max(attempt + 1 - _MAX_FORMAT_PRESERVING_ATTEMPTS, 0),
        ),
    )
    is_hex = kind.isin("secret", "ipv6") & identity.rlike("^[0-9a-f:]+$")

    def substitute_char(character: Column, index: Column) -> Column:
        alphabet = F.when(is_hex & (character != ":"), "0123456789abcdef")
        for pattern, letters in _ALPHABETS:
            alphabet = alphabet.when(character.rlike(pattern), letters)
        return _random_char(alphabet.otherwise(character), index)

    def apply_format_rules(candidate: Column) -> Column:
        luhn_digit = ((10 - entities.luhn_remainder(candidate)) % 10).cast("string")
        iban_check_digits = F.lpad(
            (98 - entities.iban_remainder(candidate)).cast("string"), 2, "0"
        )
        octets = [
            _random_int(223, 0) + 1,
            _random_int(256, 1),
            _random_int(256, 2),
            _random_int(254, 3) + 1,
        ]
        return (
            F.when(
                kind == "card", F.overlay(candidate, luhn_digit, F.length(candidate))
            )
            .when(kind == "iban", F.overlay(candidate, iban_check_digits, 3))
            .when(kind == "ipv4", F.concat_ws(".", *octets))
            .otherwise(candidate)
        )

    candidate = F.concat(
        prefix,
        F.array_join(F.transform(F.split(body, ""), substitute_char), ""),
        suffix,
    )
    return F.transform(F.array(candidate), apply_format_rules)[0]


def _format_surrogate() -> Column:
    """Format a mention's ``surrogate`` to match the grouping or case of ``value``. Fall back to ``value`` if null."""
    kind = F.col("kind")
    value = F.col("value")
    surrogate = F.col("surrogate")

    def match_grouping(group: Column, index: Column) -> Column:
        return F.concat(
            F.left(group, F.length(group) - 1), F.substr(surrogate, index + 1, F.lit(1))
        )

    def match_case(character: Column, index: Column) -> Column:
        original_char = F.substr(value, index + 1, F.lit(1))
        return F.when(
            original_char != F.lower(original_char), F.upper(character)
        ).otherwise(character)

    groups = F.regexp_extract_all(value, F.lit("[ ().-]*[0-9A-Z]"), 0)
    number = F.concat(
        F.array_join(F.transform(groups, match_grouping), ""),
        F.substr(surrogate, F.length("identity") + 1),
    )
    return (
        F.when(surrogate.isNull(), value)
        .when(kind == "secret", surrogate)
        .when(kind.isin(*entities.NUMBER_KINDS), number)
        .otherwise(F.array_join(F.transform(F.split(surrogate, ""), match_case), ""))
    )


def _random_int(upper_bound: Column | int, salt: Column | int) -> Column:
    return F.pmod(F.xxhash64("seed", F.lit(salt)), F.lit(upper_bound)).cast("int")


def _random_char(alphabet: Column, salt: Column | int) -> Column:
    return F.substr(alphabet, _random_int(F.length(alphabet), salt) + 1, F.lit(1))

"""Keyed, format-preserving pseudonymization of entities, using only DataFrame operations.

An entity is a ``kind`` and a normalized ``value`` that identifies it regardless of how a mention is formatted. Its
surrogate is derived from a keyed hash and has the same format. Generation is retried until no surrogate collides
with another surrogate or a real value, so distinct entities stay distinct.
"""

from __future__ import annotations

import hmac
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.columns import (
    constant_array,
    first_match,
    evaluate_once,
    recode,
)
from tallyforge.llm import entities
from tallyforge.sources.tables import union_all
from tallyforge.workspace import materialize_as_parquet

# After this many attempts, a format's value space is considered exhausted and each retry adds one character.
MAX_FORMAT_ATTEMPTS = 12
# Attempts to sample a given name from its gender and script's list before synthesizing one with a matching suffix.
MAX_LIST_ATTEMPTS = 4
SECRET_PREFIX_PATTERN = f"^(?:{entities.SECRET_LABEL})?{entities.KEY_PREFIX}?"
# Patterns for the prefix and suffix of a value that its surrogate preserves.
PRESERVED_AFFIXES = {
    "email": ("", r"\.[^.]+"),
    "name": ("", f"(?:(?<=..)(?:{'|'.join(entities.GENDERED_ENDINGS)}))?"),
    "phone": (entities.CALLING_CODE, ""),
    "card": (r"\d", ""),
    "iban": ("[A-Z]{2}", ""),
    "ipv6": ("..", ""),
}


def normalize_entity(kind: Column, mention: Column) -> Column:
    """Return a mention's canonical value by normalizing its case, separators or label, depending on its kind.

    A phone number without a calling code is assumed to be North American and is prefixed with 1.
    """
    digits = F.regexp_replace(mention, r"\D", "")
    return first_match(
        [
            (
                kind == "phone",
                F.when(mention.startswith("+"), digits).otherwise(
                    F.concat(F.lit("1"), digits)
                ),
            ),
            (kind.isin("card", "ssn"), digits),
            (kind == "iban", F.replace(mention, F.lit(" "))),
            (kind == "secret", F.regexp_replace(mention, SECRET_PREFIX_PATTERN, "")),
        ],
        F.lower(mention),
    )


def format_surrogate(
    kind: Column, mention: Column, value: Column, surrogate: Column
) -> Column:
    """Format a surrogate to match the case, separators and prefix of the original mention."""
    return first_match(
        [
            (
                kind.isin("phone", "card", "ssn", "iban"),
                _match_layout(mention, F.length(value), surrogate),
            ),
            (
                kind == "secret",
                F.concat(
                    F.regexp_extract(mention, SECRET_PREFIX_PATTERN, 0), surrogate
                ),
            ),
        ],
        _match_case(mention, surrogate),
    )


def assign_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """Return ``kind``, ``value`` and ``surrogate`` per distinct entity. This mapping can reverse the pseudonymization.

    On a collision, the smallest value gets the surrogate and the others retry. A name missing from the given-name
    lists takes the most frequent non-null ``gender`` of its mentions, with ties broken alphabetically.
    """
    originals = materialize_as_parquet(
        mentions.groupBy("kind", "value").agg(
            F.mode("gender", deterministic=True).alias("gender")
        )
    )
    pending = originals.withColumn("names", _name_list())
    reserved = originals.selectExpr("kind", "value AS surrogate")
    assigned = []
    for attempt in count():
        candidates = materialize_as_parquet(
            pending.select("kind", "value", _draw(key, attempt).alias("surrogate"))
        )
        available = candidates.join(reserved, ["kind", "surrogate"], "left_anti")
        assigned.append(
            materialize_as_parquet(
                available.groupBy("kind", "surrogate").agg(
                    F.min("value").alias("value")
                )
            )
        )
        reserved = reserved.unionByName(assigned[-1].drop("value"))
        pending = materialize_as_parquet(
            pending.join(assigned[-1], ["kind", "value"], "left_anti")
        )
        if pending.isEmpty():
            return union_all(assigned)


def _name_list() -> Column:
    """Look up the name list and synthetic-name ``ending`` for a given name's script and gender, if known."""
    name_lists = [
        {
            "script": script,
            "gender": gender,
            "choices": list(map(str.lower, names)),
            "ending": suffix,
        }
        for ((script, gender), names), suffix in zip(
            entities.GIVEN_NAMES.items(), entities.GIVEN_NAME_ENDINGS
        )
    ]
    name_lists = constant_array(
        name_lists,
        "struct<script: string, gender: string, choices: array<string>, ending: string>",
    )
    script = first_match(
        [
            (F.col("value").rlike(rf"^\p{{Is{name}}}"), name)
            for name, _ in entities.GIVEN_NAMES
        ]
    )
    by_name = F.filter(
        name_lists, lambda entry: F.array_contains(entry["choices"], F.col("value"))
    )
    by_gender = F.filter(
        name_lists,
        lambda entry: (entry["gender"] == F.col("gender"))
        & (entry["script"] == script),
    )
    return F.when(F.col("kind") == "name", F.get(F.concat(by_name, by_gender), 0))


def _draw(key: str, attempt: int) -> Column:
    inner_key, outer_key = (
        F.lit(hmac.digest(key.encode(), f"{label}{attempt}".encode(), "sha256").hex())
        for label in "io"
    )
    kind = F.col("kind")
    value = F.col("value")
    names = F.col("names")
    patterns = {
        name: f"^({head})(.*?)({tail})$"
        for name, (head, tail) in PRESERVED_AFFIXES.items()
    }
    pattern = recode(kind, patterns, "^()(.*)()$")
    prefix, body, suffix = (
        F.call_function("regexp_extract", value, pattern, F.lit(group))
        for group in (1, 2, 3)
    )
    padding = F.repeat(
        recode(kind, {"email": "b", "name": "a"}, "0"),
        max(0, attempt + 1 - MAX_FORMAT_ATTEMPTS),
    )
    is_hex = (kind == "ipv6") | (kind == "secret") & value.rlike(
        "^(?:[0-9a-f]+|[0-9A-F]+)$"
    )

    def generate_surrogate(seed: Column) -> Column:
        def apply_kind_rules(candidate: Column) -> Column:
            sampled_name = F.get(
                names["choices"],
                _random_index(seed, F.lit(-1), F.size(names["choices"])),
            )
            rules = [
                (
                    names.isNotNull(),
                    (
                        sampled_name
                        if attempt < MAX_LIST_ATTEMPTS
                        else F.concat(candidate, names["ending"])
                    ),
                ),
                (
                    kind == "ip",
                    F.concat(
                        _random_ipv4_address(value, seed),
                        F.substr(candidate, F.length(value) + 1),
                    ),
                ),
                (kind == "card", _with_luhn_check_digit(candidate, _luhn_sum(value))),
                (kind == "iban", _with_iban_check(candidate)),
            ]
            return first_match(rules, candidate)

        return evaluate_once(
            F.concat(
                prefix,
                _randomize_characters(F.concat(body, padding), seed, is_hex),
                suffix,
            ),
            apply_kind_rules,
        )

    return evaluate_once(
        F.sha2(
            F.concat(outer_key, F.sha2(F.concat_ws(":", inner_key, kind, value), 256)),
            256,
        ),
        generate_surrogate,
    )


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return F.array_join(F.transform(F.split(text, ""), func), "")


def _random_index(seed: Column, position: Column, num_choices: Column) -> Column:
    return F.pmod(F.xxhash64(seed, position), num_choices).cast("int")


def _randomize_characters(text: Column, seed: Column, is_hex: Column) -> Column:
    """Replace each letter and digit with a random one of the same alphabet and case, falling back to its script."""

    def find_alphabet(alphabets: Sequence[str], char: Column) -> Column:
        cased_alphabets = constant_array([*alphabets, *map(str.upper, alphabets)])
        return F.get(
            F.filter(cased_alphabets, lambda alphabet: alphabet.contains(char)), 0
        )

    def replace_char(char: Column, position: Column) -> Column:
        def sample_alphabet(alphabet: Column) -> Column:
            return F.substring(
                alphabet,
                _random_index(seed, position, F.length(alphabet)) + 1,
                F.lit(1),
            )

        def sample_script(script_range: Column) -> Column:
            code_point = script_range["first"] + _random_index(
                seed, position, script_range["size"]
            )
            return F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")

        normalized = F.regexp_replace(char, r"\p{N}", "0")
        hex_alphabet, text_alphabet = (
            find_alphabet(alphabets, normalized)
            for alphabets in (entities.HEX_ALPHABETS, entities.ALPHABETS)
        )
        alphabet = F.when(is_hex, hex_alphabet).otherwise(text_alphabet)
        script_ranges = constant_array(
            entities.script_alphabets(), "struct<start: int, first: int, size: int>"
        )
        script_range = F.try_element_at(
            F.filter(script_ranges, lambda r: r["start"] <= F.ascii(char)), F.lit(-1)
        )
        return F.coalesce(
            evaluate_once(alphabet, sample_alphabet),
            F.when(char.rlike(r"\p{L}"), evaluate_once(script_range, sample_script)),
            char,
        )

    return F.when(text == "", text).otherwise(_map_characters(text, replace_char))


def _random_ipv4_address(address: Column, seed: Column) -> Column:
    """Generate a valid IPv4 address with the same number of digits per octet as ``address``."""

    def randomize_octet(octet: Column, position: Column) -> Column:
        minimum, num_choices = (
            F.element_at(F.lit(by_length), F.length(octet))
            for by_length in ([0, 10, 100], [10, 90, 156])
        )
        return (
            minimum + F.pmod(F.xxhash64(seed, F.lit("octet"), position), num_choices)
        ).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), randomize_octet), ".")


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit),
            F.lit(0),
            lambda a, b: a + b,
        )
        % 10
    )


def _with_luhn_check_digit(digits: Column, checksum: Column) -> Column:
    """Set the last digit so the Luhn sum equals ``checksum``, preserving whether the original number was valid."""
    body = F.left(digits, F.length(digits) - 1)
    return F.concat(
        body,
        F.pmod(checksum - _luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast(
            "string"
        ),
    )


def _with_iban_check(iban: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    country = F.left(iban, F.lit(2))
    account = F.substr(iban, F.lit(5))
    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_mod97
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _match_layout(mention: Column, value_length: Column, surrogate: Column) -> Column:
    """Replace the mention's last ``value_length`` letters and digits with the surrogate, preserving separators."""

    def replace_char(char: Column, position: Column) -> Column:
        remaining = F.regexp_count(F.substr(mention, position + 1), F.lit(r"\w"))
        is_replaced = char.rlike(r"\w") & (remaining <= value_length)
        return F.when(
            is_replaced, F.substring(surrogate, value_length - remaining + 1, F.lit(1))
        ).otherwise(char)

    return F.concat(
        _map_characters(mention, replace_char), F.substr(surrogate, value_length + 1)
    )


def _match_case(mention: Column, surrogate: Column) -> Column:
    def apply_case(char: Column, position: Column) -> Column:
        is_upper = F.substring(
            mention, F.least(position + 1, F.length(mention)), F.lit(1)
        ).rlike(r"\p{Lu}")
        return F.when(is_upper, F.upper(char)).otherwise(char)

    return _map_characters(surrogate, apply_case)

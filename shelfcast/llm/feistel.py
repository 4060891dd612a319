"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression.

Uses an alternating Feistel network with digit-wise addition (Bellare, Ristenpart, Rogaway and Stegers,
"Format-Preserving Encryption", 2009). The halves are the digits at even and odd positions. Each round shifts one
half by a keyed SHA-256 of the other, so every round is invertible and the network is a bijection for any radices.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    char,
    coalesce,
    concat_ws,
    conv,
    lit,
    pmod,
    sequence,
    sha2,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

ROUNDS = 10

# Inclusive character ranges. A character is only ever replaced by one from the same range.
ALPHABETS = (
    ("0", "9"),
    ("A", "Z"),
    ("a", "z"),
    ("À", "Ö"),
    ("Ø", "Þ"),
    ("à", "ö"),
    ("ø", "þ"),
)


class PermutationKey(NamedTuple):
    """The key string that selects a permutation, and whether to apply its inverse."""

    text: str
    is_inverse: bool = False


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return transform(array(value), body)[0]


def permute(digits: Column, radices: Column, key: PermutationKey) -> Column:
    """Apply the permutation selected by ``key`` to an array of digits, each less than its corresponding radix."""
    direction = -1 if key.is_inverse else 1

    def run_rounds(radices: Column) -> Column:
        def apply_round(state: Column, round_idx: Column) -> Column:
            def shift_half(seed: Column) -> Column:
                def shift_digit(digit: Column, pos: Column) -> Column:
                    shift = conv(
                        substring(sha2(concat_ws("|", seed, pos), 256), 1, 15), 16, 10
                    )
                    shifted = pmod(digit + direction * shift.cast("long"), radices[pos])
                    return when(pos % 2 == round_idx % 2, shifted).otherwise(digit)

                return transform(state, shift_digit)

            fixed_half = F.filter(state, lambda _, pos: pos % 2 != round_idx % 2)
            message = concat_ws(
                "|",
                lit(key.text),
                round_idx,
                radices.cast("string"),
                fixed_half.cast("string"),
            )
            return let(sha2(message, 256), shift_half)

        return aggregate(
            lit(list(range(ROUNDS))[::direction]),
            digits.cast("array<long>"),
            apply_round,
        )

    return let(radices, run_rounds)


def permute_valid(
    digits: Column,
    radices: Column,
    key: PermutationKey,
    is_valid: Callable[[Column], Column],
    most_invalid: int,
) -> Column:
    """Permute a valid number within the valid subset of a domain that has at most ``most_invalid`` invalid values.

    Uses cycle walking: the permutation is reapplied until the result is valid (Black and Rogaway, "Ciphers with
    Arbitrary Finite Domains", 2002). No invalid value can be visited twice, which bounds the iteration count.
    """

    def make_state(candidate: Column, is_done: Column) -> Column:
        return struct(candidate.alias("digits"), is_done.alias("is_done"))

    def step(state: Column, _: Column) -> Column:
        next_state = let(
            permute(state["digits"], radices, key), lambda x: make_state(x, is_valid(x))
        )
        return when(state["is_done"], state).otherwise(next_state)

    initial_state = make_state(digits.cast("array<long>"), lit(False))
    return aggregate(sequence(lit(0), lit(most_invalid)), initial_state, step)["digits"]


def permute_characters(text: Column, key: PermutationKey) -> Column:
    """Apply a format-preserving permutation that keeps each character's class: digit, uppercase or lowercase.

    Other characters are unchanged. Inputs that differ only in case produce outputs that differ only in case.
    """

    def encode_char(character: Column) -> Column:
        def make_encoding(first: Column, radix: int) -> Column:
            digit = F.ascii(character) - first
            return struct(
                first.alias("first"), lit(radix).alias("radix"), digit.alias("digit")
            )

        branches = (
            when(
                character.between(first, last),
                make_encoding(lit(ord(first)), ord(last) - ord(first) + 1),
            )
            for first, last in ALPHABETS
        )
        return coalesce(*branches, make_encoding(F.ascii(character), 1)).withField(
            "character", character
        )

    def decode_char(encoded: Column, digit: Column) -> Column:
        return when(encoded["radix"] == 1, encoded["character"]).otherwise(
            char(encoded["first"] + digit)
        )

    return let(
        transform(split(text, ""), encode_char),
        lambda chars: array_join(
            zip_with(chars, permute(chars["digit"], chars["radix"], key), decode_char),
            "",
        ),
    )

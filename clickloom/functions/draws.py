"""Deterministic random values, computed from a seed, a row's key and a label.

``rand()`` changes with partitioning and with task retries. Here every value is derived from a 64-bit hash
instead, so a row gets the same values on any cluster, in any order, in batch or streaming jobs.
Expressions are passed and returned as SQL strings.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import blake2b

from clickloom.functions.quoting import identifier, literal, format_literals

DEFAULT_SEED = 42

_HEX_DIGITS_PER_HASH = 16
_MANTISSA_BITS = 53


def row_bits(seed: int, key_columns: Sequence[str]) -> str:
    """Return SQL that hashes the seed and ``key_columns`` to 64 random bits. Null counts as a distinct key value."""
    if not key_columns:
        raise ValueError("random draws need at least one key column")
    # xxhash64 skips nulls, so each key is preceded by a null flag to distinguish (null, 1) from (1, null).
    hash_args = ", ".join(
        f"{key} is null, {key}" for key in map(identifier, key_columns)
    )
    return f"xxhash64({seed:d}L, {hash_args})"


def derive_bits(bits: str, label: str | int) -> str:
    """Return SQL for 64 new random bits, independent of ``bits`` and of those derived with any other label."""
    salt = int.from_bytes(
        blake2b(str(label).encode(), digest_size=8).digest(), signed=True
    )
    return f"xxhash64({bits} ^ {salt}L)"


def check_bounds(low: float, high: float) -> None:
    """Raise ``ValueError`` if ``low`` is greater than ``high``."""
    if low > high:
        raise ValueError(f"bounds are reversed: {low} is above {high}")


def _full_match_sql(value: str, pattern: str) -> str:
    return f"{value} rlike " + literal(rf"\A{pattern}\z")


class ValueGenerator(ABC):
    """Base class for generators that map random bits to a value."""

    @abstractmethod
    def draw(self, bits: str) -> str:
        """Return a SQL expression that generates a value from ``bits``."""


class DomainGenerator(ValueGenerator):
    """A generator that can also validate external values against its domain."""

    @abstractmethod
    def accepts(self, value: str) -> str:
        """Return a SQL predicate that checks whether ``value`` is in the domain. It is null for a null value."""


@dataclass(frozen=True)
class UniformInteger(DomainGenerator):
    """A uniform integer with inclusive bounds. A bound may be a SQL expression over the row."""

    low: int | str
    high: int | str

    def __post_init__(self) -> None:
        if isinstance(self.low, int) and isinstance(self.high, int):
            check_bounds(self.low, self.high)

    def draw(self, bits: str) -> str:
        return f"(pmod({bits}, bigint({self.high}) - ({self.low}) + 1) + ({self.low}))"

    def accepts(self, value: str) -> str:
        return f"{value} >= {self.low} and {value} <= {self.high}"


@dataclass(frozen=True)
class UniformReal(DomainGenerator):
    """A uniform real rounded to ``places`` decimals, so each bound is half as likely as an interior value."""

    low: float
    high: float
    places: int

    def __post_init__(self) -> None:
        check_bounds(self.low, self.high)

    def draw(self, bits: str) -> str:
        scale = 10**self.places
        scaled_low = round(self.low * scale)
        scaled_high = round(self.high * scale)
        # Sampling integer half steps and dividing once gives the double nearest each decimal, with no float rounding.
        half_step = f"pmod({bits}, {max(2 * (scaled_high - scaled_low), 1)})"
        return f"(shiftright({half_step} + {2 * scaled_low + 1}, 1) / {scale}D)"

    def accepts(self, value: str) -> str:
        return f"{value} >= {self.low} and {value} <= {self.high}"


@dataclass(frozen=True)
class Bernoulli(ValueGenerator):
    """A boolean that is true with the given probability."""

    probability: float

    def __post_init__(self) -> None:
        if not 0 <= self.probability <= 1:
            raise ValueError(
                f"a probability lies between 0 and 1, unlike {self.probability}"
            )

    def draw(self, bits: str) -> str:
        return f"(shiftrightunsigned({bits}, {64 - _MANTISSA_BITS}) < {round(self.probability * 2**_MANTISSA_BITS)})"


@dataclass(frozen=True)
class Choice(DomainGenerator):
    """A value sampled uniformly from a fixed list."""

    values: Sequence[str | int | float | bool]

    def __post_init__(self) -> None:
        if not self.values:
            raise ValueError("cannot pick from an empty list of values")

    def draw(self, bits: str) -> str:
        return f"get(array({format_literals(self.values)}), int(pmod({bits}, {len(self.values)})))"

    def accepts(self, value: str) -> str:
        return f"{value} in ({format_literals(self.values)})"


@dataclass(frozen=True)
class HexId(DomainGenerator):
    """A prefix followed by lower-case hex digits. Short ids can collide, so do not use them as unique keys."""

    prefix: str
    digits: int = 6

    def __post_init__(self) -> None:
        if self.digits < 1:
            raise ValueError(f"an id needs at least one digit, not {self.digits}")

    def draw(self, bits: str) -> str:
        parts = [literal(self.prefix)] if self.prefix else []
        for offset in range(0, self.digits, _HEX_DIGITS_PER_HASH):
            width = min(self.digits - offset, _HEX_DIGITS_PER_HASH)
            value = f"shiftrightunsigned({derive_bits(bits, offset) if offset else bits}, {64 - 4 * width})"
            parts.append(f"lower(lpad(hex({value}), {width}, '0'))")
        return f"concat({', '.join(parts)})"

    def accepts(self, value: str) -> str:
        return _full_match_sql(value, rf"\Q{self.prefix}\E[0-9a-f]{{{self.digits}}}")


@dataclass(frozen=True)
class MacAddress(DomainGenerator):
    """Six uniform bytes in lower-case hex, separated by colons. No bits are reserved."""

    def draw(self, bits: str) -> str:
        digits = HexId("", 12).draw(bits)
        octets = ", ".join(
            f"substring({digits}, {start}, 2)" for start in range(1, 12, 2)
        )
        return f"concat_ws(':', {octets})"

    def accepts(self, value: str) -> str:
        return _full_match_sql(value, "[0-9a-f]{2}(:[0-9a-f]{2}){5}")


@dataclass(frozen=True)
class Template(ValueGenerator):
    """A string whose ``{}`` placeholders are filled with independent random values or SQL expressions over the row.

    The result is null if any placeholder value is null.
    """

    text: str
    slots: Sequence[ValueGenerator | str]

    def __post_init__(self) -> None:
        if self.text.count("{}") != len(self.slots):
            raise ValueError(
                f"template {self.text!r} does not have {len(self.slots)} slots"
            )

    def draw(self, bits: str) -> str:
        prefix, *suffixes = self.text.split("{}")
        parts = [literal(prefix)] if prefix else []
        for position, (slot, suffix) in enumerate(zip(self.slots, suffixes)):
            value = (
                slot
                if isinstance(slot, str)
                else slot.draw(derive_bits(bits, position) if position else bits)
            )
            parts.append(f"string({value})")
            if suffix:
                parts.append(literal(suffix))
        return f"concat({', '.join(parts)})"


@dataclass(frozen=True)
class ListOf(DomainGenerator):
    """An array of independent random elements with a uniformly distributed length. Only the length is validated."""

    element: ValueGenerator
    shortest: int
    longest: int

    def __post_init__(self) -> None:
        check_bounds(0, self.shortest)
        check_bounds(self.shortest, self.longest)

    def draw(self, bits: str) -> str:
        # The lambda also disables whole-stage codegen, so Spark splits the projection into small methods. A single
        # method generating a whole event exceeds the JVM's JIT size limit and runs half as fast.
        length = UniformInteger(self.shortest, self.longest).draw(bits)
        element = self.element.draw("xxhash64(_list_bits, _position)")
        return f"transform(array_repeat({bits}, int({length})), (_list_bits, _position) -> {element})"

    def accepts(self, value: str) -> str:
        return UniformInteger(self.shortest, self.longest).accepts(
            f"array_size({value})"
        )


@dataclass(frozen=True)
class BackdatedTimestamp(ValueGenerator):
    """The epoch seconds in column ``base``, minus a uniform random offset."""

    base: str
    offset: UniformInteger

    def draw(self, bits: str) -> str:
        return f"({identifier(self.base)} - {self.offset.draw(bits)})"

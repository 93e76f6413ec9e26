"""Strict and fast reading of JSON held in strings.

A *field* is a member read as text: a string without its quotes, a number or flag as written, an
object or array as compact JSON. It is null if the member is missing or JSON null, or if the text
is not exactly one valid JSON object.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from listinglens.functions.text import full_match

# Marks where a layout holds a field: takes the field's name and the pattern of its value.
FieldCapture = Callable[[str, str], str]

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_DECIMAL = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_NAMED_GROUP = re.compile(r"\(\?P<(\w+)>")

_NUMBER = r"-?(?>0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
# The text up to the next number that a parser would respell, such as 1.50 or -0, and that number.
_NON_CANONICAL_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?>0|-?[1-9][0-9]*+)(?![0-9.eE]))*+)'
    rf"({_NUMBER})(?=\s*[,}}\]])"
)
# The values that a layout lets other members have: plain scalars, and arrays or objects of them.
_SCALAR = rf'(?>"[^"\\\x00-\x1f]*+"|{_NUMBER}|true|false|null)'
_PAIR = rf'"\w++": *+{_SCALAR}'
_FLAT_VALUE = rf"(?>{_SCALAR}|\[(?:{_SCALAR}(?:, *+{_SCALAR})*+)?+\]|\{{(?:{_PAIR}(?:, *+{_PAIR})*+)?+\}})"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even inside a branch or a lambda."""
    return F.transform(F.array(value), use)[0]


def parse_object(text: Column, members: str) -> Column:
    """``text`` as a struct of the given DDL members, or null unless it is one object that fits.

    ``from_json`` stops at the object's closing brace and ignores what follows. So the text is
    parsed as the middle one of three array items. The outer two hold the text's own hash, which the
    text cannot imitate in order to close the array early.
    """

    def between_seals(seal: Column) -> Column:
        opening = F.concat(F.lit('{"items":[{"seal":"'), seal, F.lit('"},'))
        wrapped = F.concat(opening, text, F.lit(',{"seal":"'), seal, F.lit('"}]}'))
        schema = f"items ARRAY<STRUCT<{members}, seal STRING>>, error STRING"

        def middle_item(result: Column) -> Column:
            first, middle, last = (F.get(result["items"], index) for index in range(3))
            is_sealed = (
                (F.size(result["items"]) == 3)
                & (first.seal == seal)
                & (last.seal == seal)
            )
            return F.when(
                result["error"].isNull() & is_sealed, middle.dropFields("seal")
            )

        return bind(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), middle_item)

    return bind(_sentinel_for(text), between_seals)


@dataclass(frozen=True, eq=False)
class JsonParser:
    """A kind of JSON text, most instances of which one serializer wrote in one layout.

    Reading JSON is the main cost of most jobs, and starting a parser costs more than a short text
    takes to read. A text that matches a layout is thereby proven valid, and the same match captures
    its fields. First the usual layout is tried, then one that takes the members in any order and
    with unknown ones among them. Every other text goes through the parser. So the layouts decide
    only the speed, never the result.

    Attributes:
        paths: For each field, the keys that lead to it, joined by dots.
        members: Gives the pattern of each member's usual values.
        usual_orders: The orders in which the serializer writes keys; ``key?`` may be missing.
    """

    paths: Mapping[str, str]
    members: Callable[[FieldCapture], Mapping[str, str]]
    usual_orders: Sequence[str]

    def usual_layout(self, slot: FieldCapture) -> str:
        """A pattern for what stands between the outer braces."""
        values = self.members(slot)

        def member(entry: str) -> str:
            key = entry.removesuffix("?")
            pattern = f',"{key}":{values[key]}'
            return pattern if key == entry else f"(?:{pattern})?+"

        orders = (
            "".join(map(member, order.split()))[1:] for order in self.usual_orders
        )
        return f"(?:{'|'.join(orders)})"

    def free_layout(self, slot: FieldCapture) -> str:
        """The same for the wanted members in any order, among any others, and with spaces."""
        wanted = {
            key: value for key, value in self.members(slot).items() if "(?P<" in value
        }
        # A null captures nothing, so after a member of the same name it would leave that one's.
        members = [
            f'"{key}": *+{value}' + (f'(?!(?s:.*)"{key}")' if "null" in value else "")
            for key, value in wanted.items()
        ]
        members.append(rf'"(?!(?:{"|".join(wanted)})")\w++": *+{_FLAT_VALUE}')
        return rf'(?:(?>{"|".join(members)})(?>, *+(?=")|(?=\}})))*+'

    def is_valid(self, text: Column) -> Column:
        """Whether ``text`` is one complete JSON object; never null."""
        usual, free = (
            _compile_layout(layout, ())[0]
            for layout in (self.usual_layout, self.free_layout)
        )
        parses = parse_object(text, "unused STRING").isNotNull()
        return text.isNotNull() & (
            full_match(text, rf"\{{(?:{usual}|{free})\}}") | parses
        )

    def main_field(self, text: Column, name: str) -> Column:
        """A field that the usual layout always has, in one place. Cheaper than :meth:`fields`."""

        def captured(layout: Callable[[FieldCapture], str]) -> Column:
            pattern, _ = _compile_layout(layout, (name,))
            return F.regexp_extract_all(text, F.lit(rf"\A\{{{pattern}\}}\z"))

        usual = captured(self.usual_layout)
        free = F.array_remove(captured(self.free_layout), "")
        return F.coalesce(
            F.get(usual, 0), F.get(free, 0), self._parse(text, (name,))[name]
        )

    def fields(self, text: Column, *names: str) -> Column:
        """A struct of the named fields of ``text``."""
        return bind(
            self.captures(text, names), lambda parts: self.assemble(parts, text, names)
        )

    def captures(self, text: Column, names: Sequence[str]) -> Column:
        """The first half of :meth:`fields`: what the usual layout captures."""
        return _extract_groups(text, self.usual_layout, names)

    def assemble(self, parts: Column, text: Column, names: Sequence[str]) -> Column:
        """The second half: the struct from the :meth:`captures`, or else by the slower means."""
        unusual = bind(
            _extract_groups(text, self.free_layout, names),
            lambda free_parts: _struct_if_matched(free_parts, names).otherwise(
                self._parse(text, names)
            ),
        )
        return _struct_if_matched(parts, names).otherwise(unusual)

    def _parse(self, text: Column, names: Sequence[str]) -> Column:
        """The parser would turn 58.10 into 58.1, so such numbers pass it as marked strings."""
        paths = {name: self.paths[name] for name in names}
        keys = sorted({path.partition(".")[0] for path in paths.values()})
        members = ", ".join(f"`{key}` STRING" for key in keys)
        quote = F.lit('"')

        def read(mark: Column, marked: Column) -> Column:
            def field(top: Column, path: str) -> Column:
                value = (
                    F.get_json_object(marked, f"$.{path}") if "." in path else top[path]
                )
                for marker in (F.concat(quote, mark), F.concat(mark, quote), mark):
                    value = F.replace(value, marker)
                return value

            def pick(top: Column) -> Column:
                values = (field(top, path).alias(name) for name, path in paths.items())
                return F.when(top.isNotNull(), F.struct(*values))

            return bind(parse_object(marked, members), pick)

        def with_mark(mark: Column) -> Column:
            as_string = F.concat(F.lit('$1"'), mark, F.lit("$2"), mark, quote)
            marked = F.regexp_replace(text, _NON_CANONICAL_NUMBER, as_string)
            return bind(marked, lambda marked: read(mark, marked))

        return bind(_sentinel_for(text), with_mark)


def _sentinel_for(text: Column) -> Column:
    """A short string that ``text`` does not contain."""
    return F.concat(F.lit("~"), F.hex(F.xxhash64(text)), F.lit("~"))


def _compile_layout(
    layout: Callable[[FieldCapture], str], capturing: Sequence[str]
) -> tuple[str, list[str]]:
    """A layout's pattern, and the field that each of its capturing groups holds."""
    named = layout(
        lambda name, value: f"(?P<{name}>{value})" if name in capturing else value
    )
    return _NAMED_GROUP.sub("(", named), _NAMED_GROUP.findall(named)


def _extract_groups(
    text: Column, layout: Callable[[FieldCapture], str], names: Sequence[str]
) -> Column:
    """An array that starts with "{" if the layout matched, followed by the fields' texts."""
    members, groups = _compile_layout(layout, names)
    backreferences = (
        "".join(f"${number}" for number, group in enumerate(groups, 2) if group == name)
        for name in names
    )
    pattern = rf"\A(?:(\{{){members}\}}\z|(?s:.*))"
    return F.split(
        F.regexp_replace(text, pattern, "\t".join(("$1", *backreferences))), "\t"
    )


def _struct_if_matched(parts: Column, names: Sequence[str]) -> Column:
    fields = (
        F.when(parts[i] != "", parts[i]).alias(name) for i, name in enumerate(names, 1)
    )
    return F.when(parts[0] == "{", F.struct(*fields))


def json_literal(value: list, data_type: str) -> Column:
    """A large constant array in one piece; ``lit`` would build an expression for each item."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def as_number(field: Column) -> Column:
    """A field as a finite number, else null."""
    number = field.try_cast("double")
    return F.when(full_match(field, _DECIMAL) & (F.abs(number) < float("inf")), number)


def as_flag(field: Column) -> Column:
    """A field as a boolean if it is ``true`` or ``false``, else null."""
    return F.when(field.isin("true", "false"), field == "true")


def as_texts(field: Column) -> Column:
    """A field as an array of strings, else null. Arrays of plain words need no parser."""
    is_plain = full_match(field, r'\[(?:"\w+"(?:,"\w+")*+)?\]')
    words = F.regexp_extract_all(field, F.lit(r"(\w+)"))
    return F.when(is_plain, words).otherwise(
        F.from_json(field, "ARRAY<STRING>", _STRICT_JSON_OPTIONS)
    )

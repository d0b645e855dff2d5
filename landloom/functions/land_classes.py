"""Land-use classes and the rules that assign them from map tags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from landloom.functions.literals import text

ANY_VALUE = None


class LandClass(NamedTuple):
    class_id: int
    name: str
    color: str
    thai_label: str | None = None


class TagRule(NamedTuple):
    """Assigns a class to polygons with any of these tags. Each key maps to a list of values or to ``ANY_VALUE``."""

    class_id: int
    tags: Mapping[str, Sequence[str] | None]


@dataclass(frozen=True)
class ClassScheme:
    """Land-use classes, sorted by id, and the rules that assign them. The first matching rule takes precedence."""

    classes: Sequence[LandClass]
    rules: Sequence[TagRule]

    def __post_init__(self) -> None:
        object.__setattr__(
            self,
            "classes",
            tuple(sorted(self.classes, key=lambda land_class: land_class.class_id)),
        )
        object.__setattr__(self, "rules", tuple(self.rules))
        if (
            not self.rules
            or len(set(self.ids)) != len(self.ids)
            or min(self.ids, default=0) < 1
        ):
            raise ValueError(
                "A class scheme needs at least one rule, and classes with distinct, positive codes"
            )
        for rule in self.rules:
            value_lists = [
                values for values in rule.tags.values() if values is not ANY_VALUE
            ]
            if (
                rule.class_id not in self.ids
                or not rule.tags
                or any(isinstance(v, str) or not v for v in value_lists)
            ):
                raise ValueError(
                    f"A rule needs a class of the scheme, and tags with lists of values: {rule}"
                )

    @classmethod
    def from_json(cls, config: Mapping) -> ClassScheme:
        """Build a scheme from parsed JSON with ``classes`` (:class:`LandClass`) and ``rules`` (:class:`TagRule`)."""
        return cls(
            [LandClass(**item) for item in config["classes"]],
            [TagRule(**item) for item in config["rules"]],
        )

    @property
    def ids(self) -> tuple[int, ...]:
        return tuple(land_class.class_id for land_class in self.classes)

    @property
    def tag_keys(self) -> list[str]:
        """The distinct tag keys referenced by the rules, in order of first use."""
        return list(dict.fromkeys(key for rule in self.rules for key in rule.tags))

    def from_tags(self, tags: str) -> Column:
        """Return the class id of the first rule that matches an array of tags, or null."""

        def build_condition(key: str, values: Sequence[str] | None) -> str:
            predicate = (
                "IS NOT NULL"
                if values is ANY_VALUE
                else f"IN ({', '.join(map(text, values))})"
            )
            return f"{_tag_value_sql(tags, key)} {predicate}"

        branches = " ".join(
            f"WHEN {' OR '.join(build_condition(*tag) for tag in rule.tags.items())} THEN {rule.class_id:d}L"
            for rule in self.rules
        )
        return F.expr(f"CASE {branches} END")

    def holds(self, class_id: str) -> Column:
        """Return true if the class id belongs to the scheme."""
        return F.expr(f"{class_id} IN ({self._codes})")

    def all_ids(self) -> Column:
        """Return the class ids as an array, for results that list every class."""
        return F.expr(f"array({self._codes})")

    def leading(self, counts: str) -> Column:
        """Return the most frequent class from an array of per-class counts (lowest id on ties); null if all are 0."""
        top_class = f"element_at(array({self._codes}), int(array_position({counts}, array_max({counts}))))"
        return F.expr(f"CASE WHEN array_max({counts}) > 0 THEN {top_class} END")

    def name(self, class_id: str) -> Column:
        """Return the name of a class; null for an unknown id."""
        return self._by_class(
            class_id, [land_class.name for land_class in self.classes]
        )

    def thai_label(self, class_id: str) -> Column:
        """Return the Thai label of a class, falling back to its name; null for an unknown id."""
        return self._by_class(
            class_id,
            [land_class.thai_label or land_class.name for land_class in self.classes],
        )

    def color(self, class_id: str) -> Column:
        """Return the map colour of a class; null for an unknown id."""
        return self._by_class(
            class_id, [land_class.color for land_class in self.classes]
        )

    @property
    def _codes(self) -> str:
        return ", ".join(f"{class_id:d}L" for class_id in self.ids)

    def _by_class(self, class_id: str, values: Sequence[str]) -> Column:
        branches = " ".join(
            f"WHEN {code:d} THEN {text(value)}" for code, value in zip(self.ids, values)
        )
        return F.expr(f"CASE {class_id} {branches} END")


# The default classes: id, name, map colour and Thai label.
WATER = LandClass(1, "water", "blue", "น้ำ")
URBAN = LandClass(2, "urban", "red", "เมือง")
AGRI = LandClass(3, "agri", "yellow", "เกษตร")
TREE = LandClass(4, "tree", "green", "ไม้ยืนต้น")

DEFAULT_SCHEME = ClassScheme(
    classes=(WATER, URBAN, AGRI, TREE),
    # The tag values that assign a polygon to each class.
    rules=(
        TagRule(
            WATER.class_id,
            {"natural": ["water"], "waterway": ANY_VALUE, "landuse": ["reservoir"]},
        ),
        TagRule(
            URBAN.class_id,
            {
                "building": ANY_VALUE,
                "landuse": ["residential", "commercial", "industrial"],
            },
        ),
        TagRule(
            AGRI.class_id, {"landuse": ["farmland", "meadow", "orchard", "vineyard"]}
        ),
        TagRule(TREE.class_id, {"landuse": ["forest"], "natural": ["wood"]}),
    ),
)


def tag_value(tags: str, key: str) -> Column:
    """Return the first value for a key in an array of key/value structs, or null."""
    return F.expr(_tag_value_sql(tags, key))


def _tag_value_sql(tags: str, key: str) -> str:
    return f"get({tags}, int(array_position({tags}.key, {text(key)})) - 1).value"

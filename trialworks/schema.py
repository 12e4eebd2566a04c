"""Record schemas: attribute names, order and kind (symbolic or continuous)."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trialworks.functions.sql import quoted

LABEL = "label"


@dataclass(frozen=True)
class RecordSchema:
    """A record's ordered attributes, each symbolic (categorical string) or continuous (numeric)."""

    attributes: tuple[str, ...]
    symbolic: tuple[str, ...]

    def __post_init__(self) -> None:
        if len({name.lower() for name in self.columns}) != len(self.columns):
            raise ValueError(
                f"attribute names must differ from each other and from '{LABEL}'"
            )
        if unknown := set(self.symbolic) - set(self.attributes):
            raise ValueError(
                f"symbolic names that are no attributes: {sorted(unknown)}"
            )

    @property
    def continuous(self) -> tuple[str, ...]:
        return tuple(name for name in self.attributes if name not in self.symbolic)

    @property
    def columns(self) -> tuple[str, ...]:
        """The attribute column names, followed by the label column."""
        return (*self.attributes, LABEL)

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        types = dict.fromkeys(self.columns, "string") | dict.fromkeys(
            self.continuous, "double"
        )
        return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in types.items())

    @classmethod
    def from_declarations(cls, lines: Iterable[str]) -> RecordSchema:
        """Parse the ``<name>: continuous.`` and ``<name>: symbolic.`` lines of a schema file."""
        declarations = [line.strip() for line in lines if line.strip()]
        if not declarations:
            raise ValueError("the schema file declares no attributes")
        attributes, symbolic = [], []
        for declaration in declarations:
            name, colon, kind = (part.strip() for part in declaration.partition(":"))
            if not name or not colon:
                raise ValueError(
                    f"expected '<name>: <kind>.' but found {declaration!r}"
                )
            attributes.append(name)
            if kind.endswith("symbolic."):
                symbolic.append(name)
        return cls(tuple(attributes), tuple(symbolic))

    @classmethod
    def from_column_types(
        cls, df: DataFrame, ignore: Iterable[str] = ()
    ) -> RecordSchema:
        """Infer the schema from a DataFrame, treating string columns as symbolic."""
        excluded_columns = {LABEL, *ignore}
        types = {
            name: dtype for name, dtype in df.dtypes if name not in excluded_columns
        }
        return cls(
            tuple(types), tuple(name for name in types if types[name] == "string")
        )


# The attributes of a network connection record, in CSV field order.
CONNECTION_SCHEMA = RecordSchema(
    attributes=tuple("""
        duration protocol_type service flag src_bytes dst_bytes land wrong_fragment urgent hot
        num_failed_logins logged_in num_compromised root_shell su_attempted num_root
        num_file_creations num_shells num_access_files num_outbound_cmds is_host_login
        is_guest_login count srv_count serror_rate srv_serror_rate rerror_rate srv_rerror_rate
        same_srv_rate diff_srv_rate srv_diff_host_rate dst_host_count dst_host_srv_count
        dst_host_same_srv_rate dst_host_diff_srv_rate dst_host_same_src_port_rate
        dst_host_srv_diff_host_rate dst_host_serror_rate dst_host_srv_serror_rate
        dst_host_rerror_rate dst_host_srv_rerror_rate
        """.split()),
    symbolic=tuple(
        "protocol_type service flag land logged_in is_host_login is_guest_login".split()
    ),
)

# The column that identifies a connection record.
CONNECTION_KEY = "conn_id"

# Class labels for reviewed connections, ordered by class index (0, 1).
NORMAL = "normal"
ATTACK = "attack"
CONNECTION_CLASSES = (NORMAL, ATTACK)

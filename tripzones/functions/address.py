"""Area label and postcode from a reverse-geocoder JSON answer.

The answer is parsed once into ``MAP<STRING, STRING>`` so an absent key can be
told apart from a key holding JSON null (a struct could not).  Parsing is the
JVM ``from_json``; malformed text gives null instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripzones.functions._util import col

# Address keys searched for an area label, in priority order.
AREA_KEYS = ("commercial", "neighbourhood", "suburb", "road")


def parse_address(payload) -> Column:
    """The ``address`` object of a payload as a string map, or null.

    Null when the payload is not JSON, has no ``address``, or its address is
    not an object.  Non-string leaves (numbers, nested objects) come back as
    their JSON text.
    """
    # Parsing the whole payload as a map rejects truncated or broken JSON;
    # a nested object comes back as its JSON text and is parsed once more.
    top = F.from_json(col(payload), "map<string,string>", {"mode": "PERMISSIVE"})
    raw = top["address"]
    obj = F.when(F.substring(F.ltrim(raw), 1, 1) == F.lit("{"), raw)
    return F.from_json(obj, "map<string,string>", {"mode": "PERMISSIVE"})


def area_label(address, keys=AREA_KEYS) -> Column:
    """Value of the first key present among ``keys``.

    A present key holding JSON null ends the search with null; plain
    ``coalesce`` would fall through to the next key instead.
    """
    m = col(address)
    expr = F.lit(None).cast("string")
    for k in reversed(keys):
        expr = F.when(F.map_contains_key(m, F.lit(k)), m[k]).otherwise(expr)
    return expr


def postcode(address) -> Column:
    """Postcode text before the first ':'; null if absent, JSON null or empty."""
    raw = col(address)["postcode"]
    head = F.split_part(raw, F.lit(":"), F.lit(1))
    return F.when(head != F.lit(""), head)

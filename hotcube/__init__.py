"""hotcube: space-time hot-spot analysis on Spark.

Point events (taxi pickups, say) are filtered to a study envelope, counted
in a longitude x latitude x time grid, summed over 3 x 3 x 3 neighbourhoods
and scored with the Getis-Ord Gi* statistic; the hottest cells are ranked,
mapped, clustered and streamed. Every step is a DataFrame function built
from Spark's own expressions.

Subpackages: ``functions`` (column expressions), ``sources`` (trip tables,
raw lines, tallies, sinks), ``operators`` (cells, neighbourhoods, moments,
Gi*, ranking, components), ``plans`` (whole analyses), ``streaming``
(Structured Streaming jobs) and ``jobs`` (ready-made jobs over a folder of
tables).
"""

__version__ = "0.1.0"

"""An air-quality and weather lakehouse on PySpark.

Sensor readings and gridded forecasts are landed, refined, joined in space and time and served as a star schema,
while the live stream raises alerts between batch runs.

* ``functions``: column expressions.
* ``operators``: generic DataFrame operators that handle data skew and return exact results.
* ``sources``: table definitions, file readers and the shared scratch directory.
* ``plans``: DataFrame transformations that define each data product.
* ``models``: prediction and clustering models.
* ``jobs``: batch entry points that read, transform, write and report.
* ``streaming``: consumers of the live stream.
* ``queries``: end-to-end queries that compute each data product from a directory of landed tables.
"""

__version__ = "0.1.0"

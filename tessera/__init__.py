"""Neighbourhood analytics on sparse integer grids and keyed changelog streams.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst can prune columns, push filters into the
Parquet scan and keep the work inside whole-stage code generation.

Sub-packages:

* ``functions``  column expressions (keys, time bins, payload codecs, rules)
* ``operators``  batch operators over grids and change logs
* ``sources``    table readers, the file-backed record log and sinks
* ``streaming``  Structured Streaming jobs over the record log
* ``plans``      end-to-end jobs that read a folder of tables
"""

__version__ = "0.1.0"

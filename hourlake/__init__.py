"""hourlake: export wide hourly event logs into typed, hour-partitioned Parquet.

Layers:

- :mod:`hourlake.spec` declares the export's column layout;
- :mod:`hourlake.functions` holds the column functions (casts, JSON, time);
- :mod:`hourlake.operators` holds DataFrame operators (conform, slices, the
  job log and its transitions, reports);
- :mod:`hourlake.sources` reads and writes tables (warehouse queries, the
  staging area, the hour-partitioned output table);
- :mod:`hourlake.plans` composes them into export and replay runs;
- :mod:`hourlake.streaming` runs the same work as Structured Streaming queries;
- :mod:`hourlake.jobs` are ready-to-run jobs over a folder of tables.
"""

from hourlake.spec import AD_REQUEST_LAYOUT, ColumnSpec, LayoutSpec

__all__ = ["AD_REQUEST_LAYOUT", "ColumnSpec", "LayoutSpec"]

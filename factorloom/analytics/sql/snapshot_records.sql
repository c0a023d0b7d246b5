SELECT DISTINCT *, coalesce(sector, '__MISSING_SECTOR__') AS sector_label FROM signal_snapshot

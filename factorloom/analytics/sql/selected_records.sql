-- uses: snapshot_records
SELECT * FROM snapshot_records WHERE sector_label IN ('SOFTWARE', 'MEDICINE', '__MISSING_SECTOR__')

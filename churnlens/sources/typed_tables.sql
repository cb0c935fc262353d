-- Typed {table}: YYYYMMDD text parsed to DATE, NaN seconds as NULL, all else unchanged.
SELECT {columns} FROM {table}

-- One night's findings with the run date.
SELECT *, DATE '{as_of}' AS as_of FROM ({all_findings})

WITH unpacked AS {{repaired_snapshot}}
FROM {{packed_activity}}

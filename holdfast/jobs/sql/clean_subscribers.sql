WITH unpacked AS {{cleaned_snapshot}}
FROM {{packed_activity}}

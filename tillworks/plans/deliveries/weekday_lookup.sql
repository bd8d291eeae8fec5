SELECT check_id, day_abbrev, day_name FROM parcel_checks LEFT JOIN day_names ON abbrev = day_abbrev

SELECT * FROM ($lead_changes_merge)

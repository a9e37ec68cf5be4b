SELECT lead_id, first_contact_at, day FROM ($clean_leads)

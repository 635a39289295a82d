SELECT code, name, id, corridor_id FROM sites

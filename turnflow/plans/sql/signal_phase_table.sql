SELECT junction_id, controller, program_id, "offset", CAST(i - 1 AS INTEGER) AS phase_idx,
       phases[i].state AS state, phases[i].duration AS duration, phases[i].min_dur AS min_dur, phases[i].max_dur AS max_dur,
       phases[i].vehext AS vehext, phases[i].yellow AS yellow, phases[i].red AS red, phases[i].name AS name,
       list_sum(list_transform(phases, lambda p: coalesce(p.duration, 0.0))) + 0.0 AS cycle,
       TRY_CAST(list_filter(params, lambda kv: kv.key IN ('cycleTime', 'total-cycle-length'))[1].value AS DOUBLE) AS cycle_param
FROM (SELECT *, unnest(range(1, len(phases) + 1)) AS i FROM signal_programs)

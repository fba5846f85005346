SELECT window_end, kind, entity, suspects FROM sliding_blame

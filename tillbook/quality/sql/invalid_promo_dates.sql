FROM promotions WHERE start_dt > end_dt

SELECT i.*, c.wk_num, c.yr_wk_num FROM retail_inventory i JOIN retail_calendar c ON c.cal_dt = i.cal_dt

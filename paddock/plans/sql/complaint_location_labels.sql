SELECT cmplnt_num, loc_of_occur_desc, prem_typ_desc,
       CASE WHEN loc_of_occur_desc IS NOT NULL AND prem_typ_desc IS NOT NULL THEN loc_of_occur_desc || ' ' || prem_typ_desc END AS complete_loc
FROM complaints

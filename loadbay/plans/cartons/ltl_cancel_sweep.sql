-- uses: outbound_cartons
SELECT lpn_id, tc_lpn_id, ship_via, tracking_nbr, tc_lpn_id || '_202407010130' AS file_name,
       'CancelShipUnit|' || tc_lpn_id || '|0|' AS command
FROM outbound_cartons
WHERE tc_company_id = 1 AND lpn_facility_status >= 90 AND tracking_nbr IS NOT NULL
  AND last_updated_dttm > TIMESTAMP '2024-06-19 01:30:00'
  AND ship_via NOT IN (
      'UTST', 'UTSA', 'UCEX', 'UCST', 'IUE1', 'IUE2', 'IUEG', 'IUW1', 'IUW2', 'IUWG', 'IUA1',
      'IUA2', 'IUAG', 'FA1D', 'FA2D', 'FAGD', 'FE1D', 'FE2D', 'FEGD', 'FW1D', 'FW2D', 'FWGD',
      'UA3D', 'UE1D', 'UE2D', 'UE3D', 'UEGD', 'UP1D', 'UP2D', 'UPCN', 'UPG', 'UPWW', 'USTD',
      'UW1D', 'UW2D', 'UW3D', 'UWEX', 'UWGD', 'UWSS')
